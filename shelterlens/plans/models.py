"""Predictive jobs: stay length, adoption at intake and surgical complication risk, trained
with Spark ML on history before a cut-off date and scored on the following year; and a
simple monthly incidence forecast.

Features use only what is known at the moment of prediction (intake or surgery), plus, for
stay length, diagnoses made in the first three days. Training and scoring run on the
cluster; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import day_diff, week_diff
from ..operators.temporal import band_join
from ..sources.tables import Tables, animals
from .clinical import complication_diagnoses, condition_labels, disease_group, followed_by_complication

CUTOFF = dt.datetime(2025, 1, 1)
SCORE_END = dt.datetime(2026, 1, 1)


def _encoded(categorical: list[str], numeric: list[str]) -> list:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}__i", handleInvalid="keep") for c in categorical]
    ohe = OneHotEncoder(inputCols=[f"{c}__i" for c in categorical], outputCols=[f"{c}__v" for c in categorical],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}__v" for c in categorical] + numeric, outputCol="features",
                          handleInvalid="keep")
    return [*idx, ohe, vec]


def _intake_features(t: Tables) -> DataFrame:
    a = animals(t)
    v = t.visit.join(a, "animal_id", "left")
    age = week_diff("date_of_birth", "intake_at")
    return v.select(
        "visit_id", "animal_id", "intake_at", "outcome_at", "outcome_type",
        F.coalesce("species", F.lit("?")).alias("species"),
        F.coalesce(F.upper(F.trim("sex")), F.lit("?")).alias("sex"),
        F.coalesce(F.lower(F.trim("intake_type")), F.lit("?")).alias("intake_type"),
        F.coalesce(F.lower(F.trim("intake_subtype")), F.lit("?")).alias("intake_subtype"),
        F.month("intake_at").cast("double").alias("intake_month"),
        F.coalesce(age, F.lit(-1)).cast("double").alias("age_weeks"),
        F.when(age.isNull(), 1.0).otherwise(0.0).alias("age_missing"))


def stay_length_model(t: Tables, cutoff: dt.datetime = CUTOFF, score_end: dt.datetime = SCORE_END,
                      weight: int = 30) -> DataFrame:
    """Predicted total days of stay for every visit begun in [cutoff, score_end): the median
    stay of closed training stays (begun before ``cutoff``) in the same species, age-at-intake
    group and early-diagnosis group, drawn towards the coarser cells as if those had ``weight``
    stays. The median minimises absolute error within each cell. Without training stays there is
    no prediction (null)."""
    f = _intake_features(t)
    dx = (t.exam_condition.join(condition_labels(t), "condition_id", "left")
          .withColumn("disease", disease_group("condition")).select("animal_id", "created_at", "disease"))
    early = (band_join(dx, f.select("visit_id", "animal_id", "intake_at"), "animal_id", "created_at", "intake_at", 0, 3)
             .filter((F.col("created_at") >= F.col("intake_at"))
                     & (F.col("created_at") < F.col("intake_at") + F.expr("INTERVAL 3 DAYS")))
             .groupBy("visit_id").agg(
                 F.count(F.lit(1)).cast("double").alias("early_dx"),
                 *[F.max(F.when(F.col("disease") == g, 1.0).otherwise(0.0)).alias(f"early_{g}")
                   for g in ["diarrhea", "uri", "parvo", "ringworm"]]))
    f = f.join(early, "visit_id", "left").fillna(0.0, ["early_dx", "early_diarrhea", "early_uri", "early_parvo",
                                                        "early_ringworm"])
    f = f.withColumn("label", day_diff("intake_at", "outcome_at").cast("double"))
    age = F.col("age_weeks")
    f = f.withColumn("age_group", F.when(F.col("age_missing") == 1, "unknown").when(age <= 8, "0-8")
                     .when(age <= 20, "9-20").when(age <= 52, "21-52").when(age <= 104, "53-104").otherwise("105+"))
    f = f.withColumn("early_group", F.when(F.col("early_dx") >= 2, "2+").when(F.col("early_dx") == 1, "1").otherwise("0"))
    train = f.filter((F.col("intake_at") < F.lit(cutoff)) & F.col("outcome_at").isNotNull()
                     & (F.col("outcome_at") >= F.col("intake_at")))
    score = f.filter((F.col("intake_at") >= F.lit(cutoff)) & (F.col("intake_at") < F.lit(score_end)))
    # The absolute-error-optimal prediction of a cell is its median; it counts by the cell's number of
    # stays against the prediction of the coarser cell (species and age, then species, then all stays).
    levels = [["species", "age_group", "early_group"], ["species", "age_group"], ["species"], []]
    pred = None
    for keys in levels:
        cell = train.groupBy(*keys).agg(F.percentile_approx("label", 0.5, 10000).alias("__m"),
                                        F.count(F.lit(1)).alias("__n"))
        cell = cell.select(*keys, F.col("__m").alias(f"__m{len(keys)}"), F.col("__n").alias(f"__n{len(keys)}"))
        scored = score.select("visit_id", *keys)
        part = scored.join(F.broadcast(cell), keys, "left") if keys else scored.crossJoin(F.broadcast(cell))
        part = part.select("visit_id", f"__m{len(keys)}", f"__n{len(keys)}")
        pred = part if pred is None else pred.join(part, "visit_id")
    value = F.col("__m0").cast("double")
    for k in (1, 2, 3):
        value = F.coalesce((F.col(f"__m{k}") * F.col(f"__n{k}") + value * weight) / (F.col(f"__n{k}") + weight), value)
    return pred.select("visit_id", value.alias("predicted_days"))


def adoption_outcome_model(t: Tables, cutoff: dt.datetime = CUTOFF, score_end: dt.datetime = SCORE_END) -> DataFrame:
    """Probability at intake that a stay ends in adoption, for every intake in
    [cutoff, score_end), from a regularised logistic regression on species, age group and intake
    type, trained on closed stays begun before ``cutoff``."""
    f = _intake_features(t).withColumn("label", F.when(F.col("outcome_type") == "Adoption", 1.0).otherwise(0.0))
    train = f.filter((F.col("intake_at") < F.lit(cutoff)) & F.col("outcome_at").isNotNull())
    score = f.filter((F.col("intake_at") >= F.lit(cutoff)) & (F.col("intake_at") < F.lit(score_end)))
    f_age = F.when(F.col("age_weeks") < 0, "unknown").when(F.col("age_weeks") <= 20, "young") \
        .when(F.col("age_weeks") <= 104, "adult").otherwise("senior")
    train, score = train.withColumn("age_group", f_age), score.withColumn("age_group", f_age)
    lr = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.02, elasticNetParam=0.0)
    model = Pipeline(stages=[*_encoded(["species", "age_group", "intake_type"], []), lr]).fit(train)
    return model.transform(score).select("visit_id", vector_to_array("probability")[1].alias("adoption_probability"))


COMPLICATION_LABELS = ["Incision complications", "Surgical complication", "Anesthetic complication",
                       "Anesthetic arrest", "Dehiscence, dental", "Ranula"]


def complication_risk_model(t: Tables, cutoff: dt.datetime = CUTOFF, score_end: dt.datetime = SCORE_END,
                            days: int = 14) -> DataFrame:
    """Risk in [0, 1] that a surgery (treatment codes 201-299) is followed by a complication of
    the animal within ``days`` calendar days, for surgeries in [cutoff, score_end), from a
    regularised logistic regression on procedure and age, trained on earlier surgeries."""
    s = followed_by_complication(t.exam_treatment.filter(F.col("treatment_id").between(201, 299)),
                                 complication_diagnoses(t, COMPLICATION_LABELS), days)
    f = (s.join(animals(t), "animal_id", "left")
         .select("exam_treatment_id", "status_at", F.col("complicated").cast("double").alias("label"),
                 F.col("treatment_id").cast("string").alias("procedure"),
                 F.coalesce("species", F.lit("?")).alias("species"),
                 F.coalesce(F.upper(F.trim("sex")), F.lit("?")).alias("sex"),
                 F.coalesce(F.col("site_id").cast("string"), F.lit("?")).alias("site"),
                 F.coalesce(F.col("performed_by").cast("string"), F.lit("?")).alias("surgeon"),
                 F.coalesce(week_diff("date_of_birth", "status_at"), F.lit(-1)).cast("double").alias("age_weeks")))
    train = f.filter(F.col("status_at") < F.lit(cutoff))
    score = f.filter((F.col("status_at") >= F.lit(cutoff)) & (F.col("status_at") < F.lit(score_end)))
    f_age = F.when(F.col("age_weeks") < 0, F.lit(0.0)).otherwise(F.log1p(F.col("age_weeks")))
    f_unknown = F.when(F.col("age_weeks") < 0, F.lit(1.0)).otherwise(F.lit(0.0))
    train = train.withColumn("log_age", f_age).withColumn("age_unknown", f_unknown)
    score = score.withColumn("log_age", f_age).withColumn("age_unknown", f_unknown)
    lr = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.05, elasticNetParam=0.0)
    model = Pipeline(stages=[*_encoded(["procedure"], ["log_age", "age_unknown"]),
                             lr]).fit(train)
    return model.transform(score).select("exam_treatment_id", vector_to_array("probability")[1].alias("risk"))


def incidence_forecast(t: Tables, alpha: float = 0.5) -> DataFrame:
    """One-month-ahead case counts per disease group: simple exponential smoothing of monthly
    diagnosis counts (weight ``alpha`` on the latest month). Each month's forecast uses only
    earlier months; the row after the last month is the forecast for the next month (actual
    NULL). The per-disease window holds one row per month, so its groups are bounded by the
    calendar, not by the number of diagnoses."""
    from .clinical import monthly_condition_counts

    counts = monthly_condition_counts(t)
    long = counts.select("month", F.explode(F.array(*[
        F.struct(F.lit(g).alias("disease"), F.col(g).cast("double").alias("actual"))
        for g in ["diarrhea", "uri", "parvo", "ringworm"]])).alias("__x")).select("month", "__x.*")
    w = Window.partitionBy("disease").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    # Level after each month: fold the months so far, level = alpha * x + (1 - alpha) * level,
    # starting from the first month's count.
    history = F.collect_list("actual").over(w)
    level = F.aggregate(F.slice(history, 2, 1 << 30), history[0],
                        lambda acc, x: F.lit(alpha) * x + F.lit(1.0 - alpha) * acc)
    lv = long.withColumn("__level", level)
    nxt = lv.select("disease", F.add_months("month", 1).alias("month"), F.col("__level").alias("forecast"))
    return (nxt.join(long, ["disease", "month"], "left")
            .select("disease", "month", F.round("forecast", 3).alias("forecast"), "actual"))
