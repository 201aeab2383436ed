"""Whitening of embedding vectors: independent directions, each with variance 1.

The directions of greatest variance are right singular vectors of the centred vectors. They are found without ever
forming the covariance, whose squares would cost half of the digits:

1. Every task centres its vectors block by block and reduces them to a small triangle by QR. Triangles are stacked and
   reduced again, in two steps, so that no task or the driver holds more than a few of them at once.
2. Householder reflections from both sides make the last triangle bidiagonal.
3. The differential quotient-difference algorithm with shifts (dqds) finds its singular values to full relative accuracy.
4. Each direction comes from a twisted factorisation, which needs no iteration, and the reflections turn it back.

Vectors count once, however often they are repeated, so that copies don't bend the directions. Vectors that are null, or
have null or non-finite entries, are dropped, and so are those whose length isn't the commonest one (of equally common
ones the longest). Directions without variance can't be scaled and are left out; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import stored

EPS = np.finfo(float).eps
MERGERS = 64


@dataclass
class Whitening:
    """Number and sum of the fitted vectors, the variance and direction (a column) of each component, and the variance in all."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - self.sums / max(self.n, 1)

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)


def in_steps(df: DataFrame, column: str, steps: int) -> DataFrame:
    """Rows with a usable vector, and ``__x``: its entries in whole ``steps`` per unit, rounded down."""
    bad = F.exists(column, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    rows = df.filter(F.col(column).isNotNull() & ~F.coalesce(bad, F.lit(True)) & (F.size(column) > 0))
    lengths = rows.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return (rows.filter(F.size(column) == (lengths.length if lengths else 0))
            .withColumn("__x", F.transform(column, lambda c: F.floor(c.cast("double") * steps).cast("long"))))


def blocks(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def triangle(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred vectors."""
    def reduce(centre):
        def run(batches):
            r = np.zeros((0, 0))
            for x in blocks(batches):
                x = x.reshape(-1, size) - centre
                r = np.linalg.qr(np.vstack([r.reshape(-1, size), x]), mode="r")
            if r.size:
                yield pa.RecordBatch.from_arrays([pa.array([r.ravel()], pa.list_(pa.float64()))], names=["r"])
        return run

    size = len(centre)
    factors = vectors.select("__x").mapInArrow(reduce(centre), "r array<double>")
    for tasks in (MERGERS, 1):
        factors = factors.repartition(tasks).mapInArrow(reduce(np.zeros(size)), "r array<double>")
    return np.array(factors.first()[0]).reshape(-1, size)


def bidiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right-hand rotation V of a matrix, so that U' A V is bidiagonal."""
    size = a.shape[1]
    a = np.vstack([a, np.zeros((max(size - len(a), 0), size))]).astype(float)
    v = np.eye(size)

    def mirror(x):  # the unit vector whose reflection turns x into a multiple of the first axis
        x = x.copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        return x / length if length else x

    for k in range(size):
        u = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < size - 2:
            u = mirror(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ u, u)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling, by dqds."""
    q, e = diagonal ** 2, np.append(upper ** 2, 0.0)
    found, last, shifted = [], len(q) - 1, np.zeros(len(q))  # shifts taken off each value so far
    while last >= 0:
        if last == 0 or e[last - 1] <= EPS ** 2 * (q[last] + shifted[last]):
            found.append(q[last] + shifted[last])
            last -= 1
            continue
        first = last  # the part that hangs together
        while first and e[first - 1] > EPS ** 2 * (q[first] + shifted[first]):
            first -= 1
        # The lesser eigenvalue of the last two rows is close to the least of all; a shift beyond it fails and is halved.
        a, b, c = q[last - 1] + (e[last - 2] if last - 1 > first else 0), q[last] + e[last - 1], q[last - 1] * e[last - 1]
        shift = max((a + b) / 2 - np.hypot((a - b) / 2, np.sqrt(c)), 0.0)
        while (step := _shifted(q[first:last + 1], e[first:last], shift)) is None:
            shift = shift / 2 if shift > EPS * q[last] else 0.0
        q[first:last + 1], e[first:last] = step
        shifted[first:last + 1] += shift
    return np.sort(found)[::-1]


def _shifted(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One dqds transform; None if the shift exceeds the least value."""
    new_q, new_e, rest = np.empty_like(q), np.empty_like(e), q[0] - shift
    for i in range(len(e)):
        if rest < 0:
            return None
        new_q[i] = rest + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i], rest = e[i] * ratio, rest * ratio - shift
    new_q[-1] = rest
    return None if rest < 0 else (new_q, new_e)


def twisted_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit right singular vector (a column) for each squared singular value. Of values that agree to half of the digits
    the vectors are made orthogonal."""
    scale = np.abs(diagonal).max() * EPS
    diagonal = np.where(np.abs(diagonal) < scale, scale, diagonal)
    d, l = diagonal ** 2, upper / diagonal[:-1]
    size, tiny, out = len(d), scale ** 2 * EPS, []
    for value in values:
        down, up = np.zeros(size - 1), np.zeros(size - 1)
        s, p = np.full(size, -value), np.full(size, d[-1] - value)
        for i in range(size - 1):
            pivot = s[i] + d[i]
            down[i] = d[i] * l[i] / (pivot if abs(pivot) > tiny else tiny)
            s[i + 1] = down[i] * l[i] * s[i] - value
        for i in range(size - 2, -1, -1):
            pivot = d[i] * l[i] ** 2 + p[i + 1]
            ratio = d[i] / (pivot if abs(pivot) > tiny else tiny)
            up[i], p[i] = l[i] * ratio, p[i + 1] * ratio - value
        close = [v for v, other in zip(out, values) if abs(other - value) <= np.sqrt(EPS) * value]
        for twist in np.argsort(np.abs(s + p + value), kind="stable"):
            z = np.zeros(size)
            z[twist] = 1
            for i in range(twist - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist, size - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                for v in close:
                    z -= v * (v @ z)
            if (length := np.linalg.norm(z)) > 0.1:  # else a direction that is there already
                out.append(z / length)
                break
    return np.array(out).T


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Directions of greatest variance of distinct vectors ``__x``."""
    def add(batches):
        n, total = 0, 0
        for x in blocks(batches):
            n, total = n + len(x), total + x.sum(axis=0)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([n] * len(total), pa.int64()), pa.array(total, pa.int64())], names=["at", "n", "total"])

    sums = vectors.select("__x").mapInArrow(add, "at int, n long, total long").groupBy("at").agg(F.sum("n"), F.sum("total")).orderBy("at").collect()
    if not sums:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0)
    n, totals = sums[0][1], np.array([r[2] for r in sums], np.int64)
    r = triangle(vectors, totals / n)
    diagonal, upper, turn = bidiagonal(r)
    values = squared_singular_values(diagonal, upper)
    values = values[:components][values[:components] > max(values[0], 1e-300) * (EPS * len(values)) ** 2]
    directions = turn @ twisted_vectors(diagonal, upper, values) if len(values) else np.zeros((len(totals), 0))
    return Whitening(n, totals, values / n, directions, float((r ** 2).sum()) / n)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest difference between the covariance of the whitened fitted vectors and the identity matrix."""
    names = [f"w{k}" for k in range(len(model.variances))]

    def run(batches):
        for x in blocks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in model.apply(x).T], names=names)

    if not names:
        return 0.0
    white = vectors.select("__x").mapInArrow(run, ", ".join(f"{c} double" for c in names))
    found = white.agg(*[F.covar_pop(a, b) for i, a in enumerate(names) for b in names[i:]]).first()
    wanted = [float(a == b) for i, a in enumerate(names) for b in names[i:]]
    return max(abs(x - y) for x, y in zip(found, wanted))


def whitened(df: DataFrame, column: str, components: int = 4, steps: int = 256) -> DataFrame:
    """One row per usable vector and component: the columns of ``df`` but the vector, component (from 1, by falling
    variance), n (fitted vectors), deviation (squared distance from the mean in units of 1/n steps; null if it exceeds
    a long), whitened, explained (share of the variance) and identity_error. Input columns named like these are replaced."""
    rows = in_steps(df, column, steps)
    vectors = stored(rows.select("__x").distinct(), "vectors")
    model = fit(vectors, components)
    error, count = identity_error(vectors, model), len(model.variances)
    fields = [T.StructField("component", T.IntegerType()), *(T.StructField(c, T.LongType()) for c in ("n", "deviation")),
              *(T.StructField(c, T.DoubleType()) for c in ("whitened", "explained", "identity_error"))]
    kept = [c for c in df.columns if c != column and c.lower() not in {f.name for f in fields}]
    source = rows.select("__x", *[F.col(f"`{c}`") for c in kept])
    schema = T.StructType([*source.schema.fields[1:], *fields])

    def run(batches):
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            x = next(blocks([batch]))
            apart = x * model.n - model.sums  # may wrap around, as may the sum; what fits a long comes out right
            exact = (apart ** 2).sum(axis=1)
            fits = ((model.centred(x) * model.n) ** 2).sum(axis=1) < 2.0 ** 63
            each = np.repeat(np.arange(len(x)), count)
            new = [np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)), np.full(len(each), model.n), None, model.apply(x).ravel(),
                   np.tile(model.variances / model.total, len(x)), np.full(len(each), error)]
            new[2] = pa.array(exact[each], mask=~fits[each])
            yield pa.RecordBatch.from_arrays([*(batch.column(i).take(pa.array(each)) for i in range(1, batch.num_columns)), *map(pa.array, new)], names=schema.names)

    return source.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The first four whitened components of every usable embedding: vec_id, component, n, deviation, whitened,
    explained, identity_error."""
    return whitened(spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
