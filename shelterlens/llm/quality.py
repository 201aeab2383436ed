"""Quality classifier: regularised quadratic discriminant over document statistics.

Every text is reduced to a few transformed statistics (lengths, shares of character classes,
repetition). Spark sums the first and second moments of each class over all labelled rows; the
driver only sees those sums, shrinks each class covariance towards the pooled one and its diagonal,
and keeps the Cholesky factors. A text's score is the probability of the good class, from the
difference of the two Mahalanobis log-densities.

Null and empty texts are scored by the same statistics (all zero). Without labelled rows of both
classes every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import map_texts

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
STOPS = b".,;:?'\"()-"
SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in STOPS)
SPACES = b" \t\n\x0b\x0c\r"
WIDTH = 12


def statistics(text: str) -> list[float]:
    """The transformed statistics of one text; shares enter as logarithms, which are closer to normal."""
    raw = text.encode("utf-8", "replace")
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    size, n = max(len(raw), 1), max(len(words), 1)

    def share(kind: bytes) -> float:
        return np.log((len(raw) - len(raw.translate(None, kind))) / size + 0.002)

    pairs = len(set(zip(words, words[1:])))
    return [np.log1p(len(words)), np.log1p(len(lines)), np.log(len(raw) / n + 1), share(UPPER), share(DIGITS),
            share(STOPS), share(SYMBOLS), share(SPACES), np.log((len(words) - len(set(words))) / n + 0.02),
            np.log((len(words) - 1 - pairs) / n + 0.02) if words else np.log(0.02),
            np.log((len(lines) - len(set(lines))) / max(len(lines), 1) + 0.02),
            np.log(max(map(len, words), default=0) + 1)]


def with_statistics(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``statistics``, an array of ``WIDTH`` numbers."""
    kind = pa.list_(pa.float64())
    return map_texts(df, [text], [T.StructField("statistics", T.ArrayType(T.DoubleType()))],
                     lambda texts: [pa.array([statistics(t) for t in texts], kind)], keep)


@dataclass
class QualityModel:
    """Mean, inverse Cholesky factor and log-density constant of the bad (0) and the good (1) class."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    constants: list[float]

    def scores(self, x: np.ndarray) -> np.ndarray:
        if not self.means:
            return np.full(len(x), 0.5)
        bad, good = (c - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
                     for m, f, c in zip(self.means, self.factors, self.constants))
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit(labelled: DataFrame, label: str = "quality", shrink: float = 0.1, ridge: float = 0.01) -> QualityModel:
    """Fit from rows with ``statistics`` and a 0/1 label: class covariance, shrunk by ``shrink`` towards the
    pooled covariance, plus ``ridge`` times the pooled variances on the diagonal."""
    def moments(batches):
        for batch in batches:
            y = np.array(batch.column(1).to_pylist())
            x = np.array(batch.column(0).to_pylist(), float).reshape(len(y), WIDTH)
            x = np.hstack([np.ones((len(x), 1)), x])
            for k in (0, 1):
                total = (x[y == k].T @ x[y == k]).ravel()
                yield pa.RecordBatch.from_arrays([pa.array([k] * len(total)), pa.array(np.arange(len(total))), pa.array(total)],
                                                 names=["label", "cell", "total"])

    cells = (labelled.filter(F.col(label).isin(0, 1)).select("statistics", F.col(label).cast("long"))
             .mapInArrow(moments, "label long, cell long, total double")
             .groupBy("label", "cell").agg(F.sum("total")).collect())
    sums = np.zeros((2, (WIDTH + 1) ** 2))
    for k, cell, total in cells:
        sums[k, cell] = total
    sums = sums.reshape(2, WIDTH + 1, WIDTH + 1)
    n = sums[:, 0, 0]
    if min(n) < 1:
        return QualityModel([], [], [])
    means = [s[0, 1:] / s[0, 0] for s in sums]
    scatter = [s[1:, 1:] - s[0, 0] * np.outer(m, m) for s, m in zip(sums, means)]
    pooled = sum(scatter) / n.sum()
    model = QualityModel(means, [], [])
    for k in (0, 1):
        cov = (1 - shrink) * scatter[k] / n[k] + shrink * pooled
        factor = np.linalg.cholesky(cov + np.diag(ridge * np.diag(pooled) + 1e-6))
        model.factors.append(np.linalg.inv(factor))
        model.constants.append(float(np.log(n[k] / n.sum()) - np.log(np.diag(factor)).sum()))
    return model


def score(df: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted`` (1 from a score of 0.5 on)."""
    def run(texts):
        s = model.scores(np.array([statistics(t) for t in texts]).reshape(len(texts), WIDTH))
        return [pa.array(s), pa.array((s >= 0.5).astype(np.int32))]

    return map_texts(df, [text], [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())],
                     run, keep)


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit from documents and their ``labels`` (doc_id, quality). Repeated label rows count once; documents
    are reduced to their statistics before the join, so no text is shuffled."""
    marks = labels.filter(F.col("quality").isNotNull()).select("doc_id", "quality").distinct()
    return fit(with_statistics(docs, keep=["doc_id"]).join(marks, "doc_id"))


def held_out() -> F.Column:
    """A third of the documents, by a checksum of their id, never trains the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", held_out().alias("held_out"))
    labels = spark.read.parquet(f"{base}/labels.parquet")
    model = train(docs.filter(~F.col("held_out")), labels)
    return score(docs, model, keep=["doc_id", "held_out"])
