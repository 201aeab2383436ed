"""A compact word-pair trie in memory-mapped levels.

Level one holds the hashes of words in order; level two holds, for each word, the words that came
before it (its contexts) in order. Monotone sequences (word hashes and the pointers from level one to
level two) are Elias-Fano coded: low bytes as they are, high parts as unary gaps in a bit vector.
Log-probabilities are quantised to 16 bits. A lookup finds the word, then searches for the context
within that word's range only.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np

LEVELS = 65535


def encoded(values: np.ndarray) -> list[np.ndarray]:
    """Elias-Fano code of an ascending sequence: header, low bytes, high bits. There may be over a hundred bits for each
    value, so they are only ever held packed."""
    values = values.astype(np.uint64)
    spread = int(values[-1]) // len(values) if len(values) else 0
    low_bytes = min(spread.bit_length() // 8, 7)
    low = values.view(np.uint8).reshape(-1, 8)[:, :low_bytes]
    high = (values >> np.uint64(8 * low_bytes)).astype(np.int64) + np.arange(len(values))
    bits = np.zeros((int(high[-1]) >> 3) + 1 if len(high) else 0, np.uint8)
    np.add.at(bits, high >> 3, np.uint8(128) >> (high & 7).astype(np.uint8))
    return [np.array([len(values), low_bytes], np.int64), np.ascontiguousarray(low).ravel(), bits]


def decoded(header: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    n, low_bytes = map(int, header)
    out = np.zeros((n, 8), np.uint8)
    out[:, :low_bytes] = low.reshape(n, low_bytes)
    used = np.flatnonzero(high)
    byte, bit = np.divmod(np.flatnonzero(np.unpackbits(high[used])), 8)
    top = used[byte] * 8 + bit - np.arange(n)
    return out.view(np.uint64).ravel() + (top.astype(np.uint64) << np.uint64(8 * low_bytes))


class PairTrie:
    """Log-probability terms of word pairs. Built from ascending ``words``, the number of contexts of each,
    ``contexts`` (ascending for each word), their ``values``, and each word's ``fallback`` for other contexts."""

    def __init__(self, words, degrees, contexts, values, fallback):
        every = np.concatenate([values, fallback])
        self.least = float(every.min()) if len(every) else 0.0
        self.step = max((float(every.max()) - self.least) / LEVELS, 1e-12) if len(every) else 1.0
        code = lambda x: np.round((x - self.least) / self.step).astype(np.uint16)
        parts = [*encoded(words), *encoded(np.concatenate([[0], np.cumsum(degrees)])),
                 contexts.astype(np.uint32), code(values), code(fallback)]
        handle, path = tempfile.mkstemp(prefix="trie-")
        with os.fdopen(handle, "wb") as out:
            for part in parts:
                part.tofile(out)
        # The mapping outlives the name, so nothing stays behind if the task is stopped.
        whole = np.memmap(path, np.uint8, "r") if sum(p.nbytes for p in parts) else np.zeros(0, np.uint8)
        os.unlink(path)
        at, views = 0, []
        for part in parts:
            views.append(np.frombuffer(whole, part.dtype, part.size, at) if part.size else part)
            at += part.nbytes
        self.words = decoded(*views[:3])
        self.pointers = decoded(*views[3:6]).astype(np.int64)
        self.contexts, self.values, self.fallback = views[6:]

    def lookup(self, words: np.ndarray, contexts: np.ndarray, unknown: float) -> np.ndarray:
        """The value of each pair; the word's fallback for a new context, ``unknown`` for a new word."""
        if not len(self.words):
            return np.full(len(words), unknown)
        slot = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        low, end = self.pointers[slot], self.pointers[slot + 1]
        high = end.copy()
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            less = self.contexts[middle] < contexts[open_]
            low[open_] = np.where(less, middle + 1, low[open_])
            high[open_] = np.where(less, high[open_], middle)
        code = self.fallback[slot].copy()
        hit = np.flatnonzero(low < end)
        hit = hit[self.contexts[low[hit]] == contexts[hit]]
        code[hit] = self.values[low[hit]]
        return np.where(self.words[slot] == words, self.least + code * self.step, unknown)
