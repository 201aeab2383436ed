"""Benchmark decontamination by q-gram filtering and banded alignment.

A text that holds a benchmark item with at most k edits shares at least m + 1 - q - k * q runs of q
characters with it (m: the item's length), all on diagonals that lie within k of each other. So shared
runs are counted in overlapping bands of diagonals, bands that reach the bound are kept, and each is
verified by an alignment confined to the band. Nothing within the edit budget is missed, with one exception:
for items of 13 to 15 characters the bound is below 1, so a copy with an edit is found only if ``Q`` characters in a
row are left of it. Items are looked for as a whole; a text that holds only part of a long one is not reported.

Case and the kind of white space don't matter. The benchmark is the query set: it is read in blocks of
bounded size, each of which is broadcast and met by every whole document once.

Null and empty documents hold no item. Items that are null or shorter than ``Q`` characters match
nothing. Repeated items are each reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import code_points, map_texts, mixed

Q = 8
EDIT_SHARE = 0.08
BLOCK_CHARS = 4_000_000
FILTER_BITS = 22
PASSAGE = "array<struct<item_id:long,start:long,end:long,edits:long>>"
ARROW_PASSAGE = pa.list_(pa.struct([(c, pa.int64()) for c in ("item_id", "start", "end", "edits")]))
SPACES = "\t\n\x0b\x0c\r\xa0"


def plain(text: str) -> str:
    """Lower case, with every white space as a blank; positions stay as they are."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    for space in SPACES:
        low = low.replace(space, " ")
    return low


def grams(points: np.ndarray) -> np.ndarray:
    """Hash of the run of ``Q`` characters that begins at each position; those at the very end are short."""
    padded = np.concatenate([points, np.zeros(Q, np.uint32)]).astype(np.uint64)
    h = np.zeros(len(points), np.uint64)
    for k in range(Q):
        h *= np.uint64(0x9E3779B97F4A7C15)
        h += padded[k:k + len(points)]
    return mixed(h)


def filter_places(keys: np.ndarray) -> np.ndarray:
    """Place of each hash in a bit filter: its leading bits."""
    return (keys >> np.uint64(64 - FILTER_BITS)).view(np.int64)


@dataclass
class Items:
    """A block of benchmark items and the index of their q-grams."""

    ids: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)

    def build(self) -> "Items":
        points, offsets = code_points(self.texts)
        self.lengths = np.diff(offsets)
        self.budgets = (self.lengths * EDIT_SHARE).astype(np.int64)
        self.needed = np.maximum(self.lengths + 1 - Q - self.budgets * Q, 1)
        owner = np.repeat(np.arange(len(self.texts)), self.lengths)
        place = np.arange(len(points)) - offsets[owner]
        inside = place + Q <= self.lengths[owner]
        key = grams(points)[inside]
        order = np.argsort(key, kind="stable")
        self.keys, first = np.unique(key[order], return_index=True)
        self.bounds = np.append(first, len(key))
        self.owner, self.place = owner[inside][order], place[inside][order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[filter_places(self.keys)] = True
        return self

    def candidates(self, points: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first and last diagonal) of the bands that share enough q-grams."""
        key = grams(points)
        at = np.flatnonzero(self.filter.take(filter_places(key)))
        slot = np.minimum(np.searchsorted(self.keys, key[at]), len(self.keys) - 1)
        real = self.keys[slot] == key[at]
        at, slot = at[real], slot[real]
        text = np.searchsorted(offsets, at, "right") - 1
        counts = self.bounds[slot + 1] - self.bounds[slot]
        entry = np.repeat(self.bounds[slot] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        text, at = np.repeat(text, counts), np.repeat(at, counts)
        item = self.owner[entry]
        half = self.budgets[item] + 1
        diagonal = at - offsets[text] - self.place[entry] + self.lengths[item]
        band = np.concatenate([diagonal // half, diagonal // half - 1])  # each band is two halves wide
        if not len(band):
            return
        lowest, bands = band.min(), np.ptp(band) + 1
        places, shared = np.unique((np.tile(text, 2) * len(self.texts) + np.tile(item, 2)) * bands + band - lowest, return_counts=True)
        pair, band = np.divmod(places, bands)
        text, item = np.divmod(pair, len(self.texts))
        enough = shared >= self.needed[item]
        for t, i, b in zip(text[enough], item[enough], band[enough] + lowest):
            start = b * (self.budgets[i] + 1) - self.lengths[i]
            yield int(t), int(i), int(start), int(start + 2 * self.budgets[i] + 1)


def aligned(item: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the best alignment of the whole item with some part of the text whose diagonals
    stay within ``low - budget`` to ``high + budget``; None when it takes more edits than the budget."""
    low, high = low - budget, high + budget
    width = high - low + 1
    slots = np.arange(width)
    column = low + slots  # position in the text before the first character of the item
    far = len(item) + 1
    cost = np.where((column >= 0) & (column <= len(text)), 0, far)
    start = column.copy()
    padded = np.concatenate([text, [0]])
    for i, c in enumerate(item):
        here = column + i
        inside = (here >= 0) & (here < len(text))
        step = cost + (padded[np.where(inside, here, -1)] != c)
        step[~inside] = far
        skip = np.append(cost[1:] + 1, far)  # a character of the item that the text lacks
        origin = np.where(skip < step, np.append(start[1:], 0), start)
        step = np.minimum(step, skip)
        run = step - slots  # characters of the text that the item lacks: best value to the left
        best = np.minimum.accumulate(run)
        source = np.maximum.accumulate(np.where(run == best, slots, 0))
        cost, start = best + slots, origin[source]
    end = int(cost.argmin())
    return (int(cost[end]), int(start[end]), int(column[end] + len(item))) if cost[end] <= budget else None


def blocks_of(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of at most ``BLOCK_CHARS`` characters (a longer item stands alone)."""
    block, size = Items(), 0
    for item_id, text in benchmark.select("item_id", "text").filter(F.length("text") >= Q).toLocalIterator():
        if block.ids and size + len(text) > BLOCK_CHARS:
            yield block.build()
            block, size = Items(), 0
        block.ids.append(item_id)
        block.texts.append(plain(text))
        size += len(text)
    if block.ids:
        yield block.build()


def with_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``passages``: each benchmark item that the text holds, with its position and number of edits."""
    context = docs.sparkSession.sparkContext
    kept = docs.columns if keep is None else keep
    kept = [c for c in kept if c.lower() != "passages"]
    found: list[str] = []
    for items in blocks_of(benchmark):
        shared = context.broadcast(items)

        def search(texts, shared=shared):  # this block, not the last one
            own = shared.value
            low = [plain(t) for t in texts]
            points, offsets = code_points(low)
            out: list[dict[int, tuple]] = [{} for _ in texts]
            for t, i, first, last in own.candidates(points, offsets):
                item, budget = own.texts[i], int(own.budgets[i])
                at = low[t].find(item, max(first, 0), max(last, 0) + len(item) + 1)
                hit = (0, at, at + len(item)) if at >= 0 else aligned(
                    code_points([item])[0], points[offsets[t]:offsets[t + 1]], first, last, budget)
                if hit and hit < out[t].get(i, (budget + 1,)):
                    out[t][i] = hit
            rows = [[{"item_id": own.ids[i], "start": a, "end": b, "edits": e} for i, (e, a, b) in sorted(hits.items())] for hits in out]
            return [pa.array(rows, ARROW_PASSAGE)]

        found.append(f"__passages{len(found)}")
        kind = T.StructField(found[-1], T.ArrayType(T.StructType([T.StructField(f.name, T.LongType()) for f in ARROW_PASSAGE.value_type])))
        docs = map_texts(docs, ["text"], [kind], search, list(dict.fromkeys(["text", *kept, *found[:-1]])))
    every = F.concat(*found) if found else F.array().cast(PASSAGE)
    return docs.select(*[F.col(f"`{c}`") for c in kept], every.alias("passages"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return with_passages(docs, benchmark).filter(F.size("passages") == 0).select(*[F.col(f"`{c}`") for c in docs.columns])


def leaked_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item in every document: doc_id, item_id, start, end, edits."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = with_passages(docs, spark.read.parquet(f"{base}/benchmark.parquet"), keep=["doc_id"])
    return found.select("doc_id", F.inline("passages"))
