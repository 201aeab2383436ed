"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text in Spark; only the sums per language and hash
bucket reach the driver (languages times ``BUCKETS`` numbers, whatever the corpus size). The matrix
of log-probabilities is broadcast and each batch of texts is scored with one gather per n-gram.

Texts that are null or hold no letter get the language ``und`` and score 0, as does every text when
nothing was learned. Equal posteriors go to the language that sorts first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import code_points, map_texts, sums_per_text

BUCKETS = 1 << 16
SIZES = (1, 2, 3)
UNDETERMINED = "und"


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all n-grams by position (rows: positions, columns: n), and text offsets.
    N-grams that would run past the end of their text get the bucket ``BUCKETS``."""
    points, offsets = code_points([t.lower() for t in texts])
    ends = np.repeat(offsets[1:], np.diff(offsets))
    at = np.arange(len(points))
    padded = np.concatenate([points.astype(np.uint64), np.zeros(max(SIZES), np.uint64)])
    out = np.empty((len(points), len(SIZES)), np.int64)
    for column, n in enumerate(SIZES):
        key = np.full(len(points), n, np.uint64)
        for k in range(n):
            key = (key ^ padded[k:k + len(points)]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        out[:, column] = np.where(at + n <= ends, (key % np.uint64(BUCKETS)).astype(np.int64), BUCKETS)
    return out, offsets


@dataclass
class LanguageModel:
    languages: list[str]
    log_prob: np.ndarray  # (BUCKETS + 1, languages); the last row is zero
    log_prior: np.ndarray


def train(df: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.1) -> LanguageModel:
    """Learn from all rows with a language."""
    def count(batches):
        counts: dict[str, np.ndarray] = {}

        def rows():
            for name, c in counts.items():
                at = np.flatnonzero(c)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(c[at])],
                                                 names=["lang", "bucket", "n"])
            counts.clear()

        for batch in batches:
            names = batch.column(1).to_pylist()
            texts = batch.column(0).to_pylist()
            for name in dict.fromkeys(names):
                own = [t for t, n in zip(texts, names) if n == name]
                c = counts.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                for i in range(0, len(own), 200):
                    grams, _ = gram_buckets(own[i:i + 200])
                    c += np.bincount(grams.ravel(), minlength=BUCKETS + 1)
            if len(counts) > 64:
                yield from rows()
        yield from rows()

    labelled = df.filter(F.col(lang).isNotNull()).select(F.coalesce(text, F.lit("")), F.col(lang).cast("string"))
    docs = {r[0]: r[1] for r in labelled.groupBy(labelled.columns[1]).count().collect()}
    counted = (labelled.mapInArrow(count, "lang string, bucket long, n long").filter(F.col("bucket") < BUCKETS)
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(docs)
    counts = np.zeros((BUCKETS, len(languages)))
    for j, name in enumerate(languages):
        own = counted[counted["lang"] == name]
        counts[own["bucket"].to_numpy(np.int64), j] = own["n"]
    smoothed = counts + smoothing
    log_prob = np.zeros((BUCKETS + 1, len(languages)), np.float32)
    log_prob[:BUCKETS] = np.log(smoothed / smoothed.sum(axis=0))
    prior = np.array([docs[x] for x in languages], float)
    return LanguageModel(languages, log_prob, np.log(prior / prior.sum()) if len(prior) else prior)


def identify(df: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its posterior probability, to every row."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(texts):
        m = shared.value
        found, best = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if m.languages:
            grams, offsets = gram_buckets(texts)
            # Lower-casing can change a text's length, so offsets come from the lower-cased texts.
            total = m.log_prior + sum(sums_per_text(m.log_prob[grams[:, k]], offsets) for k in range(grams.shape[1]))
            total = np.exp(total - total.max(axis=1, keepdims=True))
            total /= total.sum(axis=1, keepdims=True)
            for i, j in enumerate(total.argmax(axis=1)):
                if any(map(str.isalpha, texts[i])):
                    found[i], best[i] = m.languages[j], total[i, j]
        return [pa.array(found, pa.string()), pa.array(best)]

    return map_texts(df, [text], [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())],
                     score, keep)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score. A fifth of the documents,
    chosen by a checksum of the id, is held out from training so that accuracy can be measured on it."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select(
        "doc_id", "text", "lang", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)).alias("held_out"))
    model = train(docs.filter(~F.col("held_out")))
    return identify(docs, model, keep=["doc_id", "held_out"])
