"""Language-model scores of texts, from a word-pair model of the training rows.

The probability of word w after word v is (c(v w) + m * p(w)) / (c(v) + m) with p the smoothed share of
w and m the weight of the back-off. Its logarithm is a term that depends on the pair and its last word, and one that
depends on the context alone, so each can be computed where its counts are:

1. Word counts are summed over the corpus. Common words (over 1 / ``COMMON`` of all, so at most
   ``COMMON``) are broadcast, and so are common pairs of them. Their terms are added in place.
2. All other word occurrences go to shards by the hash of the word, or of the pair if the word is
   common, so no word or pair makes a shard large. A shard counts its pairs, builds the trie of its part of the
   model (``ngram_trie``) and looks up every occurrence.
3. Sums per document are brought back together.

Null and empty texts consist of the end of the text only. Without training rows every word is unknown.
Repeated rows are scored and counted each.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .batches import bounded, mixed
from .chat import rows_of
from .ngram_trie import PairTrie
from .words import STEP, word_hashes

COMMON = 1 << 14
BACKOFF = 200.0
SHARD_TOKENS = 4_000_000
CHUNK_TOKENS = 1_500_000
CHUNK_TEXTS = 1 << 15
LOOKUPS = 1 << 16
START, END = np.uint64(1), np.uint64(2)
ABOUT = np.dtype([("doc_id", "i8"), ("named", "?"), ("trained", "?"), ("n_tokens", "i8"), ("n_known", "i8"), ("base", "f8"), ("score", "f8")])
SUMS = np.dtype([("text", "i4"), ("n_known", "i4"), ("base", "f8"), ("score", "f8")])


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, word before, index of the text) for all words and the end of each text."""
    words, offsets = word_hashes(texts)
    sizes = np.diff(offsets) + 1
    ends = np.cumsum(sizes) - 1
    word = np.full(len(words) + len(texts), END)
    inner = np.ones(len(word), bool)
    inner[ends] = False
    word[inner] = words
    before = np.concatenate([[START], word[:-1]])
    before[ends[:-1] + 1] = START
    return word, before, np.repeat(np.arange(len(texts)), sizes)


def pair_of(word: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mixed(word * STEP + before)


def chunks(batches, columns: int):
    """Token arrays of many texts at a time, with their rows: (word, before, text index, rows). No chunk is kept here
    once it is handed on, so that a task holds one at a time if its caller drops it too."""
    held, rows, size = [], [], 0

    def joined():
        nonlocal held, rows, size
        parts, own, held, rows, size = list(zip(*held)), rows, [], [], 0
        return *(np.concatenate(parts.pop(0)) for _ in range(3)), own

    for batch in batches:
        texts = batch.column(0).to_pylist()
        others = list(zip(*[batch.column(i).to_pylist() for i in range(1, columns)])) if columns > 1 else [()] * len(texts)
        for a, b in bounded(texts):
            for c in range(a, b, 4096):
                word, before, text = tokens(texts[c:min(c + 4096, b)])
                held.append((word, before, (text + len(rows)).astype(np.int32)))
                rows += others[c:min(c + 4096, b)]
                size += len(word)
                if size > CHUNK_TOKENS or len(rows) > CHUNK_TEXTS - 4096:
                    yield joined()
    if held:
        yield joined()


def found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the wanted values in ascending ``keys``, and whether they are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    slot = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return slot, keys[slot] == wanted


@dataclass
class Totals:
    """Corpus totals, and the counts of common words and pairs by ascending hash."""

    tokens: int
    types: int
    texts: int
    words: np.ndarray
    counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray

    def base(self, count):
        """Smoothed log10 share of words that occur ``count`` times."""
        return np.log10((count + 0.5) / (self.tokens + 0.5 * (self.types + 1)))

    def term(self, pair_count, count):
        """The part of a pair's log-probability that depends on the pair and its last word."""
        return np.log10(pair_count + BACKOFF * 10 ** self.base(count))

    @staticmethod
    def context(count):
        """The part that depends on the context."""
        return -np.log10(count + BACKOFF)

    @property
    def shards(self) -> int:
        return max(1, round(self.tokens * 1.25 / SHARD_TOKENS))


def counted(texts: DataFrame, select) -> DataFrame:
    """Sums by hash of what ``select`` picks from the tokens, combined in each task before the shuffle."""
    def run(batches):
        for word, before, _, _ in chunks(batches, 1):
            key, n = np.unique(select(word, before), return_counts=True)
            del word, before
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n.astype(np.int64))], names=["hash", "n"])

    return texts.mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def fetched(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = counts.collect()
    key, n = (np.array([r[i] for r in rows], np.int64) for i in (0, 1))
    order = np.argsort(key.view(np.uint64))
    return key.view(np.uint64)[order], n[order]


def corpus_totals(training: DataFrame) -> Totals:
    """Totals over all training texts (one column)."""
    words = stored(counted(training, lambda word, before: word), "words")
    size, types, texts = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("hash") == int(END), F.col("n"))), F.lit(0))).first()
    common, counts = fetched(words.filter((F.col("n") * COMMON > size) | (F.col("hash") == int(END))))
    shared = training.sparkSession.sparkContext.broadcast(np.append(common, START))

    def both_common(word, before):
        known = np.sort(shared.value)
        return pair_of(word, before)[found(known, word)[1] & found(known, before)[1]]

    pairs, pair_counts = fetched(counted(training, both_common).filter(F.col("n") * COMMON > size))
    return Totals(size, types, texts, common, counts, pairs, pair_counts)


def planes(values: np.ndarray) -> bytes:
    """Gaps of an ascending sequence, byte by byte, so that the empty high bytes compress away."""
    return np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unplanes(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


SENT = "target long, shard long, chunk long, words binary, counts binary, contexts binary, texts binary"


def send(totals):
    """Add the terms of common words and pairs; send all other occurrences to their shards."""
    names = [c.strip().split(" ")[0] for c in SENT.split(",")]

    def rows_sent(t: Totals, k, held):
        word, before, text, rows = held.pop()
        chunk = (TaskContext.get().partitionId() << 24) + k
        about = np.zeros(len(rows), ABOUT)
        about["doc_id"], about["named"] = [r[0] or 0 for r in rows], [r[0] is not None for r in rows]
        about["trained"] = [r[1] for r in rows]
        sums = lambda values, where: np.bincount(text[where], values, len(rows))
        about["n_tokens"] = np.bincount(text, minlength=len(rows))
        slot, common = found(t.words, word)
        count = t.counts[slot[common]] if len(t.words) else np.zeros(0)
        about["n_known"], about["base"] = np.bincount(text[common], minlength=len(rows)), sums(t.base(count), common)
        about["score"] = t.context(t.texts) + sums(np.where(word[common] == END, 0, t.context(count)), common)
        pair = pair_of(word, before)
        where, frequent = found(t.pairs, pair)
        if frequent.any():
            about["score"] += sums(t.term(t.pair_counts[where[frequent]], t.counts[slot[frequent]]), frequent)
        rest = ~frequent
        word, before, text, route = word[rest], before[rest], text[rest], np.where(common, pair, word)[rest]
        shard = ((route >> np.uint64(32)) * np.uint64(t.shards) >> np.uint64(32)).astype(np.int64)
        order = np.lexsort((word, shard))
        word, shard = word[order], shard[order]
        context = (before[order] >> np.uint64(32)).astype(np.uint32) ^ before[order].astype(np.uint32)
        owner = (text[order] * 2 + about["trained"][text[order]]).astype(np.uint16)
        yield pa.RecordBatch.from_arrays([pa.array([x], f) for x, f in zip(
            (chunk, -1, chunk, None, None, None, about.tobytes()), [pa.int64()] * 3 + [pa.binary()] * 4)], names=names)
        bounds = np.flatnonzero(np.diff(shard, prepend=-1, append=-1)) if len(shard) else []
        for a, b in zip(bounds, bounds[1:]):
            first = np.flatnonzero(np.append(True, word[a + 1:b] != word[a:b - 1]))
            row = (int(shard[a]), int(shard[a]), chunk, planes(word[a:b][first]), np.diff(first, append=b - a).astype(np.uint32).tobytes(),
                   context[a:b].tobytes(), owner[a:b].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([x], f) for x, f in zip(row, [pa.int64()] * 3 + [pa.binary()] * 4)], names=names)

    def run(batches):
        for k, chunk in enumerate(chunks(batches, 3)):
            held = [chunk]
            del chunk  # its arrays go with the call that works on them
            yield from rows_sent(totals.value, k, held)

    return run


def distinct_keys(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of two 32-bit columns as ascending 64-bit keys, and the place of each row's key among them. Does
    what ``np.unique`` does with the inverse, in less than half its memory."""
    key = high.astype(np.uint64)
    key <<= np.uint64(32)
    key |= low
    order = np.argsort(key)
    key = key[order]
    first = np.append(True, key[1:] != key[:-1])[:len(key)]
    which = np.empty(len(key), np.uint32)
    place = np.cumsum(first, dtype=np.uint32)
    place -= np.uint32(1)
    which[order] = place
    return key[first], which


def pieces(batches):
    """A few rows at a time, as each may hold megabytes."""
    return (batch.slice(k, 16) for batch in batches for k in range(0, batch.num_rows, 16))


def answer(totals):
    """Count each shard's pairs, build its trie, and sum what every occurrence adds to its text."""
    def out(chunk, about, sums):
        return pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), pa.array([about], pa.binary()), pa.array([sums], pa.binary())], names=["chunk", "about", "sums"])

    def shard_sums(t: Totals, rows):
        rows = list(rows)
        own = [unplanes(r[3]) for r in rows]
        repeats = np.concatenate([np.frombuffer(r[4], np.uint32) for r in rows])
        context = np.concatenate([np.frombuffer(r[5], np.uint32) for r in rows])
        owner = np.concatenate([np.frombuffer(r[6], np.uint16) for r in rows])
        bounds = np.cumsum([0, *[len(r[6]) // 2 for r in rows]])
        chunk_ids = [r[2] for r in rows]
        del rows
        words, index = np.unique(np.concatenate(own), return_inverse=True)
        index = np.repeat(index.astype(np.uint32), repeats)
        trained = owner & 1
        key, which = distinct_keys(index, context)
        del own, repeats, context
        pair_count = np.bincount(which, trained, len(key))
        slot, common = found(t.words, words)
        count = np.bincount(index, trained, len(words))
        if common.any():
            count[common] = t.counts[slot[common]]
        at = (key >> np.uint64(32)).astype(np.int64)
        seen = pair_count > 0
        known = count > 0
        trie = PairTrie(words[known], np.bincount(at[seen], minlength=len(words))[known], key[seen].astype(np.uint32),
                        t.term(pair_count[seen], count[at[seen]]), t.term(0, count[known]))
        new = float(t.term(0, 0))
        term = np.concatenate([trie.lookup(words[at[k:k + LOOKUPS]], key[k:k + LOOKUPS].astype(np.uint32), new) for k in range(0, len(key), LOOKUPS)])
        del key, at, seen, pair_count
        rare = ~common  # common words had these terms added where they stand
        word_score, word_base = np.where(rare, t.context(count), 0), np.where(rare, t.base(count), 0)
        for chunk, a, b in zip(chunk_ids, bounds, bounds[1:]):
            text, word = owner[a:b] >> 1, index[a:b]
            texts = np.unique(text)
            sums = np.zeros(len(texts), SUMS)
            sums["text"] = texts
            for name, values in (("score", term[which[a:b]] + word_score[word]), ("base", word_base[word]), ("n_known", (rare & known)[word])):
                sums[name] = np.bincount(text, values)[texts]
            yield out(chunk, None, sums.tobytes())

    def run(batches):
        for shard, rows in groupby(rows_of(pieces(batches)), itemgetter(1)):
            if shard < 0:
                for row in rows:
                    yield out(row[2], row[6], None)
            else:  # the arrays of a shard are gone before the next one is read
                yield from shard_sums(totals.value, rows)

    return run


def gather(batches):
    """Put the sums of each chunk of texts together: one row per text."""
    for _, rows in groupby(rows_of(batches), itemgetter(0)):
        about = None
        for _, own, sums in rows:  # the row about the texts comes first
            if own is not None:
                about = np.frombuffer(own, ABOUT).copy()
            else:
                more = np.frombuffer(sums, SUMS)
                for name in ("score", "base", "n_known"):
                    about[name][more["text"]] += more[name]
        yield pa.RecordBatch.from_arrays([pa.array(about["doc_id"], mask=~about["named"]), pa.array(about["trained"].copy()), *[
            pa.array(about[c].copy()) for c in ("n_tokens", "n_known", "base", "score")]], names=["doc_id", "trained", "n_tokens", "n_known", "base_score", "score"])


def scores(docs: DataFrame) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text, trained) that are marked ``trained`` and score all rows:
    doc_id, trained, n_tokens, n_known, base_score (single words), score (pairs), train_tokens."""
    text = F.coalesce("text", F.lit("")).alias("text")
    totals = corpus_totals(docs.filter("trained").select(text))
    shared = docs.sparkSession.sparkContext.broadcast(totals)
    sent = docs.select(text, "doc_id", "trained").mapInArrow(send(shared), SENT)
    answered = (sent.repartition("target").sortWithinPartitions("shard")
                .mapInArrow(answer(shared), "chunk long, about binary, sums binary"))
    rows = answered.repartition("chunk").sortWithinPartitions("chunk", F.col("about").isNull())
    return rows.mapInArrow(gather, "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double").withColumn(
        "train_tokens", F.lit(totals.tokens).cast("long"))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score of every document; a fifth of them, by a checksum of the id, is held out from training:
    doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score."""
    trained = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 != 1, F.lit(True))
    scored = scores(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", trained.alias("trained")))
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
