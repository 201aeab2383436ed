"""Alignment of two tokenizers' tokens over the same texts, and how common each pair of tokens is.

A text is cut by both tokenizers. Wherever a token of each ends at the same byte, the text is cut, and the tokens
between two cuts form a group. All tokens of one kind in a group are linked with all of the other kind. The number
of documents that hold a pair of tokens linked tells which token of one vocabulary stands for which of the other.

The cuts of a block of documents are found in lockstep: one vector holds, for every document, a pointer to a token
of each kind. Each step moves the pointer whose token ends first, or both where they end together, which is a cut.
Long documents are dealt out over several places of the vector, so that none holds up its block. A group whose pairs
would be many is reduced to its distinct tokens first.

Null and empty texts have no tokens, and neither have texts that a tokenizer can't give back byte by byte.
Repeated rows count as documents of their own. Columns other than the results are carried along.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from ..session import stored
from .batches import map_texts
from .vocabularies import LONGEST, Remembered, shipped

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
LANE_BYTES = 512
WIDE_GROUP = 4096  # links of a group above which its distinct tokens are paired instead
COMMON_PAIRS = 1 << 18

# A blank between two words. Both tokenizers begin a new token there, whatever stands around it.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class TokenPair:
    """Two tokenizers: a byte-level one (a) and one of pieces (b), from the contents of their files."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        size_a, size_b = max(self.a.get_vocab().values()) + 1, self.b.get_piece_size()
        letters = {s: i for i, s in self._byte_letters().items()}
        plain = [self.a.id_to_token(i) or "" for i in range(size_a)]
        bytes_a = [bytes(map(letters.__getitem__, s)) if all(c in letters for c in s) else s.encode() for s in plain]
        bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(map(self.b.id_to_piece, range(size_b)))]
        self.bytes_a, self.bytes_b = bytes_a, bytes_b
        self.length_a, self.length_b = (np.array([len(x) for x in v], np.int64) for v in (bytes_a, bytes_b))
        # Each token's id followed by either mark, for writing groups.
        self.written = [f"{i}{mark}" for size, marks in ((size_a, ",|"), (size_b, ",;")) for mark in marks for i in range(size)]
        self.known = Remembered(self._word)

    @staticmethod
    def _byte_letters() -> dict[int, str]:
        """The letter by which byte-level vocabularies write each byte: itself where it can be printed, else the
        next one free from 256 on."""
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printed]
        return {b: chr(b) for b in printed} | {b: chr(256 + k) for k, b in enumerate(others)}

    def _word(self, word: str) -> tuple[bytes, bytes] | None:
        a, b = self.a.encode(" " + word, add_special_tokens=False).ids, self.b.encode(word)
        whole = (" " + word).encode("utf-8", "replace")
        if b"".join(map(self.bytes_a.__getitem__, a)) != whole or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
            return None
        return array("i", a).tobytes(), array("i", b).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words with one tokenizer after the other, and join and check their tokens together, which takes far
        less time than word by word."""
        spaced, found = [" " + w for w in words], []
        whole = [w.encode("utf-8", "replace") for w in spaced]
        a = (self.a.encode(w, add_special_tokens=False).ids for w in spaced)
        for tokens, strings, length in ((a, self.bytes_a, self.length_a), (self.b.encode(words, num_threads=1), self.bytes_b, self.length_b)):
            flat, until = array("i"), [0]
            for ids in tokens:
                flat.extend(ids)
                until.append(len(flat))
            data, at = flat.tobytes(), [flat.itemsize * k for k in until]
            given, ends = b"".join(map(strings.__getitem__, flat)), np.append(0, np.cumsum(length[flat]))[until].tolist()
            found.append([data[i:j] if given[k:m] == w else None for i, j, k, m, w in zip(at, at[1:], ends, ends[1:], whole)])
        for word, a, b in zip(words, *found):
            self.known.keep(word, None if a is None or b is None else (a, b))

    def encode_all(self, texts: Sequence[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Token ids of both kinds for each text; none if it is empty or can't be given back."""
        split = [BETWEEN_WORDS.split(t) if t else [] for t in texts]
        new = [w for w in {*itertools.chain.from_iterable(split)} if w not in self.known and len(w) <= LONGEST]
        if len(new) > 1:
            self._learn(new)
        out = []
        for words in split:
            found = [self.known[w] for w in words]
            kinds = zip(*found) if found and None not in found else ((), ())
            out.append(tuple(np.frombuffer(b"".join(k), np.int32).astype(np.int64) for k in kinds))
        return out

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return self.encode_all([text])[0]


@functools.lru_cache(1)
def token_pair(byte_level: bytes, pieces: bytes) -> TokenPair:
    return TokenPair(byte_level, pieces)


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the tokens of each kind that end together. ``ends_a`` and ``ends_b`` rise over the whole block and
    have the same last value; ``starts`` are the byte offsets at which its documents begin, and the block's end."""
    if not len(ends_a):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lanes = -(-np.diff(starts) // LANE_BYTES)
    at = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    bounds = np.append(np.repeat(starts[:-1], lanes) + at * LANE_BYTES, starts[-1])
    i, j = (np.searchsorted(ends, bounds, "right") for ends in (ends_a, ends_b))
    i, last_i, j, last_j = i[:-1], i[1:], j[:-1], j[1:]
    beyond = ends_a[-1] + 1
    ends_a, ends_b = np.append(ends_a, beyond), np.append(ends_b, beyond)
    cuts_a, cuts_b = [], []
    going = (i < last_i) | (j < last_j)
    while True:
        if not going.all():
            i, last_i, j, last_j = i[going], last_i[going], j[going], last_j[going]
        if not len(i):
            break
        a, b = ends_a[i], ends_b[j]
        together = a == b
        cuts_a.append(i[together])
        cuts_b.append(j[together])
        i, j = i + (a <= b), j + (b <= a)
        going = (i < last_i) | (j < last_j)
    return np.sort(np.concatenate(cuts_a)), np.sort(np.concatenate(cuts_b))


def linked_pairs(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, token a, token b, number of links) for every distinct pair of a document, in order. Groups end at the
    tokens ``last_a`` and ``last_b``, and ``doc`` tells the document of each group."""
    first_a, first_b = np.append(0, last_a[:-1] + 1), np.append(0, last_b[:-1] + 1)
    count_b, links = last_b - first_b + 1, (last_a - first_a + 1) * (last_b - first_b + 1)
    size_a, size_b = a.max(initial=0) + 1, b.max(initial=0) + 1
    code = lambda d, x, y: (d * size_a + x) * size_b + y

    narrow = np.flatnonzero(links <= WIDE_GROUP)
    group = np.repeat(narrow, links[narrow])
    at = np.arange(len(group)) - np.repeat(np.cumsum(links[narrow]) - links[narrow], links[narrow])
    codes, times = np.unique(code(doc[group], a[first_a[group] + at // count_b[group]], b[first_b[group] + at % count_b[group]]), return_counts=True)
    wide = [(codes, times)]
    for g in np.flatnonzero(links > WIDE_GROUP):
        x, times_x = np.unique(a[first_a[g]:last_a[g] + 1], return_counts=True)
        y, times_y = np.unique(b[first_b[g]:last_b[g] + 1], return_counts=True)
        wide.append((code(doc[g], x[:, None], y).ravel(), np.outer(times_x, times_y).ravel()))
    if len(wide) > 1:
        codes, place = np.unique(np.concatenate([c for c, _ in wide]), return_inverse=True)
        times = np.zeros(len(codes), np.int64)
        np.add.at(times, place, np.concatenate([t for _, t in wide]))
    return codes // size_b // size_a, codes // size_b % size_a, codes % size_b, times


def aligned(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Add n_a, n_b (tokens), n_groups, n_links, groups_sha256 (of the groups written as ``a1,a2|b1;a3|b2``; empty
    without tokens), pairs (each linked pair of ids once, the first in the upper 32 bits) and times (its links)."""
    contents = [shipped(docs.sparkSession, name, folder) for name in (BYTE_VOCABULARY, PIECE_VOCABULARY)]

    def run(texts: Sequence[str]):
        both = token_pair(*[c.value for c in contents])
        tokens = both.encode_all(texts)
        counts = np.array([[len(a), len(b)] for a, b in tokens], np.int64).reshape(-1, 2)
        a, b = (np.concatenate([t[k] for t in tokens]) for k in (0, 1))
        ends_a, ends_b = np.cumsum(both.length_a[a]), np.cumsum(both.length_b[b])
        until = np.cumsum(counts, axis=0)  # tokens up to each document's end
        starts = np.append(0, np.append(0, ends_a)[until[:, 0]])
        last_a, last_b = common_ends(ends_a, ends_b, starts)
        doc = np.searchsorted(until[:, 0], last_a, "right")
        groups = np.bincount(doc, minlength=len(texts))
        links = np.zeros(len(texts), np.int64)
        np.add.at(links, doc, np.diff(last_a, prepend=-1) * np.diff(last_b, prepend=-1))

        # Written in order of groups: tokens of the first kind, then of the second.
        place_a, place_b = np.searchsorted(last_a, np.arange(len(a))), np.searchsorted(last_b, np.arange(len(b)))
        size_a, size_b = len(both.bytes_a), len(both.bytes_b)
        ending_a, ending_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ending_a[last_a], ending_b[last_b] = 1, 1
        written = np.zeros(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.append(0, last_b + 1)[place_a]] = a + ending_a * size_a
        written[np.arange(len(b)) + last_a[place_b] + 1] = b + ending_b * size_b + 2 * size_a
        bounds = np.append(0, until.sum(axis=1))
        marks = []
        for k in range(len(texts)):
            line = "".join(map(both.written.__getitem__, written[bounds[k]:bounds[k + 1]].tolist()))
            marks.append(hashlib.sha256(line[:-1].encode()).hexdigest() if line else "")

        of, x, y, times = linked_pairs(a, b, last_a, last_b, doc)
        offsets = pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32())
        return [*(pa.array(c, pa.int64()) for c in (counts[:, 0], counts[:, 1], groups, links)), pa.array(marks, pa.string()),
                pa.ListArray.from_arrays(offsets, pa.array(x << 32 | y, pa.int64())),
                pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))]

    fields = [*(T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")), T.StructField("groups_sha256", T.StringType()),
              T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.LongType()))]
    return map_texts(docs, ["text"], fields, run)


def with_link_counts(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The results of ``aligned``, with two sums over each text's links in place of the pairs: count_sum, of the number
    of documents that hold the link's pair, and n_best, of links whose pair is in more documents than any other pair
    with the same first token, or in as many.

    The commonest pairs, a fixed number, are known to every task, so that only links of rare pairs are shuffled and
    none of these is frequent enough to fill a task."""
    rows = stored(aligned(docs, folder).withColumn("__row", F.monotonically_increasing_id()), "aligned")
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("held")).withColumn("token", F.shiftright("pair", 32))
    counts = stored(counts, "pairs")
    highest = counts.groupBy("token").agg(F.max("held").alias("highest"))
    counts = counts.join(highest, "token").select("pair", "held", (F.col("held") == F.col("highest")).alias("best"))
    common = F.broadcast(counts.orderBy(F.desc("held"), "pair").limit(COMMON_PAIRS))

    links = rows.select("__row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("__row", F.col("link.pairs").alias("pair"), "link.times")
    sums = lambda found: found.groupBy("__row").agg(F.sum(F.col("times") * F.col("held")).alias("count_sum"),
                                                    F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"))
    both = sums(links.join(common, "pair")).unionByName(sums(links.join(common, "pair", "left_anti").join(counts, "pair")))
    both = both.groupBy("__row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    kept = [c for c in rows.columns if c.lower() not in ("pairs", "times", "count_sum", "n_best")]
    return (rows.select(*[f"`{c}`" for c in kept]).join(both, "__row", "left")
            .withColumns({c: F.coalesce(c, F.lit(0).cast("long")) for c in ("count_sum", "n_best")}).drop("__row"))


def document_links(spark: SparkSession, base: str) -> DataFrame:
    """Tokens, groups and links of every document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return with_link_counts(docs).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
