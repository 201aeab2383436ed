"""Document fingerprints that follow edit distance: order MinHash.

Every run of ``SHINGLE`` characters is numbered by its earlier occurrences in the text. For each of
``SKETCHES`` hash functions the ``TUPLE`` runs of least hash are taken in the order in which they
stand in the text, and the tuple is hashed to 16 bits. Unlike plain MinHash, moving passages about
lowers the likeness of two fingerprints, as it raises their edit distance.

Equal texts have equal fingerprints. Null texts count as empty; all empty texts share one
fingerprint. A text shorter than a run counts as one run.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import code_points, map_texts, mixed

SHINGLE = 5
SKETCHES = 64
TUPLE = 2
MULTIPLIERS = (mixed(np.arange(1, SKETCHES + 1)) & np.uint64(0xFFFFFFFF)).astype(np.uint32) | np.uint32(1)


def fingerprint(points: np.ndarray) -> str:
    """Fingerprint of one text given as code points: four hex digits per hash function."""
    if not len(points):
        return "0" * (4 * SKETCHES)
    count = max(len(points) - SHINGLE + 1, 1)
    padded = np.concatenate([points, np.zeros(SHINGLE - 1, np.uint32)]).astype(np.uint64)
    grams = np.zeros(count, np.uint64)
    for k in range(SHINGLE):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + padded[k:k + count] + np.uint64(1)
    grams = mixed(grams)
    order = np.argsort(grams, kind="stable")
    at = np.arange(count)
    ranked = grams[order]
    first = np.maximum.accumulate(np.where(np.concatenate([[True], ranked[1:] != ranked[:-1]]), at, 0))
    numbered = np.empty(count, np.uint64)
    numbered[order] = ranked + (at - first).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    small = (mixed(numbered) >> np.uint64(32)).astype(np.uint32)
    signature = np.empty(SKETCHES, np.uint64)
    rows = max(1, (1 << 20) // count)
    for a in range(0, SKETCHES, rows):
        hashes = small * MULTIPLIERS[a:a + rows, None]
        line = np.arange(len(hashes))
        chosen = []
        for _ in range(min(TUPLE, count)):
            chosen.append(hashes.argmin(axis=1))
            hashes[line, chosen[-1]] = np.uint32(0xFFFFFFFF)
        total = np.zeros(len(hashes), np.uint64)
        for place in np.sort(np.stack(chosen), axis=0):
            total = mixed(total * np.uint64(31) + grams[place])
        signature[a:a + rows] = total
    return (signature >> np.uint64(48)).astype(">u2").tobytes().hex()


def with_fingerprints(df: DataFrame, columns: Mapping[str, str], keep: list[str] | None = None) -> DataFrame:
    """Add a fingerprint for each text column; ``columns`` maps text columns to the names of the new ones."""
    def run(*texts):
        every = list(dict.fromkeys(text for column in texts for text in column))  # equal texts are worked on once
        points, offsets = code_points(every)
        prints = {text: fingerprint(points[a:b]) for text, a, b in zip(every, offsets, offsets[1:])}
        return [pa.array([prints[text] for text in column], pa.string()) for column in texts]

    return map_texts(df, list(columns), [T.StructField(c, T.StringType()) for c in columns.values()], run, keep)


def likeness(a: str, b: str) -> F.Column:
    """Share of hash functions on which two fingerprints agree, 0 to 1."""
    cut = lambda c, i: F.substring(F.col(c), i * 4 + 1, F.lit(4))
    same = F.filter(F.sequence(F.lit(0), F.lit(SKETCHES - 1)), lambda i: cut(a, i) == cut(b, i))
    return F.size(same) / F.lit(float(SKETCHES))
