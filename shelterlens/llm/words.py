"""Hashes of words and of runs of words, for whole blocks of texts at once.

Words are what lies between ASCII white space, with A-Z in lower case. Equal words have equal 64-bit
hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from .batches import bounded, mixed

LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
STEP = np.uint64(0x9E3779B97F4A7C15)
SET_CHARS = 1 << 17


def word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets at which each text's words begin (one more at the end)."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)  # each text ends in white space
    inside = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    begins = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])]) if raw else np.zeros(1, np.int64)
    offsets = np.searchsorted(starts, begins)
    if not len(starts):
        return np.zeros(0, np.uint64), offsets
    at = np.flatnonzero(inside)
    place = (at - np.repeat(starts, ends - starts)).astype(np.uint64)
    letters = mixed((place << np.uint64(8)) + LOWER[data[at]] + np.uint64(1))
    first = np.concatenate([[0], np.cumsum(ends - starts)[:-1]])
    return mixed(np.add.reduceat(letters, first)), offsets


def shingle_sets(texts: Sequence[str], size: int) -> Iterator[np.ndarray]:
    """For each text the sorted set of hashed runs of ``size`` words; a shorter text is one run. Hashing takes many
    times the memory of the texts, so it goes in small blocks of them."""
    for a, b in bounded(texts, SET_CHARS):
        yield from _block_sets(texts[a:b], size)


def _block_sets(texts: Sequence[str], size: int) -> Iterator[np.ndarray]:
    words, offsets = word_hashes(texts)
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        runs = runs * STEP + words[k:k + len(runs)]
    runs = mixed(runs)
    for a, b in zip(offsets, offsets[1:]):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for k in range(a, b):
                whole = mixed(whole * STEP + words[k:k + 1])
            yield whole
        else:
            yield np.zeros(0, np.uint64)
