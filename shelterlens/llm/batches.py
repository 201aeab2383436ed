"""Arrow batches of text inside tasks: column passing, bounded blocks, and sums per text.

Operators that need more than SQL functions run numpy over Arrow batches. These helpers keep the
memory of such a task bounded (texts are worked on in blocks of a few million characters, however
many rows a batch has) and pass all other columns through untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_CHARS = 1 << 20


def bounded(texts: Sequence[str], limit: int = BLOCK_CHARS) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts together stay under ``limit`` characters; a longer text stands alone."""
    start = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text) > limit:
            yield start, i
            start, total = i, 0
        total += len(text)
    if start < len(texts):
        yield start, len(texts)


def map_texts(df: DataFrame, texts: Sequence[str], fields: Sequence[T.StructField],
              compute: Callable[..., list[pa.Array]], keep: Sequence[str] | None = None) -> DataFrame:
    """Add columns that ``compute`` makes from one or more text columns (null counts as empty).

    ``keep`` names the input columns to carry along (all by default). An input column named like a
    new one is replaced. ``compute`` gets one list of texts per column and returns the new arrays.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    work = [f"__text{i}" for i in range(len(texts))]
    source = df.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(w)
                         for c, w in zip(texts, work)], *[F.col(f"`{c}`") for c in kept])
    schema = T.StructType([*source.schema.fields[len(work):], *fields])

    def run(batches):
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(len(work))]
            longest = columns[0] if len(work) == 1 else ["".join(row) for row in zip(*columns)]
            for a, b in bounded(longest):
                out = compute(*[c[a:b] for c in columns])
                rest = [batch.column(i).slice(a, b - a) for i in range(len(work), batch.num_columns)]
                yield pa.RecordBatch.from_arrays([*rest, *out], names=schema.names)

    return source.mapInArrow(run, schema)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of code points, and the offsets at which each begins (one more at the end)."""
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), offsets


def sums_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between successive offsets, zero where a range is empty."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), np.float64)
    full = np.flatnonzero(offsets[1:] > offsets[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], axis=0, dtype=np.float64)
    return out


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x
