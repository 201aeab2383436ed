"""Byte-pair encoding of whole texts, and decoding back to the vocabulary's strings.

A word starts as a doubly linked list of symbols. A queue holds every neighbouring pair that the vocabulary
can merge, the earliest learnt merge first and the leftmost of equal ones. Each merge links the joined symbol to
its neighbours and queues the two new pairs; entries whose symbols have changed since are stale and are skipped
when they come up. So even a word of a million characters takes n log n steps. Short words go without the queue.

White space always separates words, and no word reaches across it, so a text is cut there first and words that
come again are looked up. Null and empty texts have no tokens. All other columns are carried along; an input column
named like a result is replaced. Repeated rows are encoded alike.
"""

from __future__ import annotations

import array
import functools
import hashlib
import heapq
import itertools
import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer

from .batches import map_texts
from .vocabularies import LONGEST, Remembered, shipped

VOCABULARY = "word_bpe_49k.json"
SHORT = 32
NO_MERGE = 1 << 62


class BytePairs:
    """A byte-pair vocabulary with its rules for cutting texts into words, from the JSON text of a tokenizer file."""

    def __init__(self, content: bytes):
        tokenizer = Tokenizer.from_str(content.decode())
        self.normalise, self.words = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        described = json.loads(content)
        model = described["model"]
        self.ids, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.ranks = {pair: rank for pair, (rank, _) in self.merges.items()}
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.strings = {i: s for s, i in (self.ids | self.special).items()}
        self.known, self.known_words = Remembered(self._chunk), Remembered(self.merged)

    def merged(self, word: str) -> list[int]:
        """Token ids of one word; characters that the vocabulary lacks are left out."""
        symbols = [self.ids.get(s) for s in [*word[:-1], word[-1:] + self.end]]
        symbols = [s for s in symbols if s is not None]
        count = len(symbols)
        if count <= SHORT:
            return self._merged_short(symbols)
        before, after, queue = list(range(-1, count - 1)), list(range(1, count + 1)), []

        def offer(left, right):
            if left >= 0 and right < count and (merge := self.merges.get((symbols[left], symbols[right]))):
                heapq.heappush(queue, (merge[0], left, symbols[left], symbols[right], merge[1]))

        for i in range(count - 1):
            offer(i, i + 1)
        while queue:
            _, left, first, second, joined = heapq.heappop(queue)
            right = after[left]
            if symbols[left] != first or right >= count or symbols[right] != second:
                continue
            symbols[left], symbols[right], after[left] = joined, None, after[right]
            if after[left] < count:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [s for s in symbols if s is not None]

    def _merged_short(self, symbols: list[int]) -> list[int]:
        """The same merges, found by looking through all pairs, which is faster than a queue for few symbols."""
        rank = self.ranks.get
        pairs = [rank(p, NO_MERGE) for p in zip(symbols, symbols[1:])]
        while pairs and (best := min(pairs)) != NO_MERGE:
            i = pairs.index(best)
            symbols[i] = self.merges[symbols[i], symbols.pop(i + 1)][1]
            del pairs[i]
            if i:
                pairs[i - 1] = rank((symbols[i - 1], symbols[i]), NO_MERGE)
            if i < len(pairs):
                pairs[i] = rank((symbols[i], symbols[i + 1]), NO_MERGE)
        return symbols

    def _chunk(self, chunk: bytes) -> bytes:
        out = []
        for part in self.marks.split(chunk.decode("utf-8", "replace")) if self.marks else [chunk.decode("utf-8", "replace")]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                for word, _ in self.words(self.normalise(part)):
                    out += self.known_words[word]
        return np.array(out, "<u4").tobytes()

    def _learn(self, chunks: list[bytes]) -> None:
        """Cut many new chunks into words at once, which takes far less time than one call for each. If special tokens or
        other white space are among them, they are left to be looked up one by one."""
        text = b" ".join(chunks).decode("utf-8", "replace")
        if text.split() != text.split(" ") or self.marks and self.marks.search(text):
            return
        whole = self.normalise(text)
        if whole.count(" ") != len(chunks) - 1:
            return
        ends, out = itertools.accumulate(len(part) + 1 for part in whole.split(" ")), [[] for _ in chunks]
        k, end = 0, next(ends)
        for word, (start, _) in self.words(whole):
            while start >= end:
                k, end = k + 1, next(ends)
            out[k] += self.known_words[word]
        for chunk, ids in zip(chunks, out):
            self.known.keep(chunk, array.array("I", ids).tobytes())

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        chunks = text.encode("utf-8", "replace").split()
        new = [c for c in {*chunks} if c not in self.known and len(c) <= LONGEST]
        if len(new) > 1:
            self._learn(new)
        return b"".join(map(self.known.__getitem__, chunks))

    def decode(self, ids: bytes) -> str:
        """The vocabulary's strings of the ids, with a blank between two tokens."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(1)
def byte_pairs(content: bytes) -> BytePairs:
    return BytePairs(content)


def with_tokens(docs: DataFrame, folder: str | None = None, name: str = VOCABULARY) -> DataFrame:
    """Add ``tokens``, the ids of each text as a list of integers."""
    content = shipped(docs.sparkSession, name, folder)

    def run(texts):
        encode = byte_pairs(content.value).encode
        return [pa.array([np.frombuffer(encode(t), "<u4").astype(np.int32) for t in texts], pa.list_(pa.int32()))]

    return map_texts(docs, ["text"], [T.StructField("tokens", T.ArrayType(T.IntegerType()))], run)


def digests(docs: DataFrame, folder: str | None = None, name: str = VOCABULARY) -> DataFrame:
    """Add n_tokens and the SHA-256 of each text's token ids and of the text that they decode to, which tells whether
    two copies of a corpus were encoded alike without storing either."""
    content = shipped(docs.sparkSession, name, folder)

    def run(texts):
        coder = byte_pairs(content.value)
        counts, ids_marks, text_marks = [], [], []
        for text in texts:
            ids = coder.encode(text)
            counts.append(len(ids) // 4)
            ids_marks.append(hashlib.sha256(ids).hexdigest())
            text_marks.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(ids_marks, pa.string()), pa.array(text_marks, pa.string())]

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType())]
    return map_texts(docs, ["text"], fields, run)


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of every document: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return digests(docs).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
