"""Quality of the predictive jobs on held-out 2025 data (trained only on earlier years)."""

import math
import os

import pandas as pd

from shelterlens import jobs


def _visits(base):
    v = pd.read_parquet(os.path.join(base, "visit.parquet"))
    a = pd.read_parquet(os.path.join(base, "animal.parquet"))
    return v.merge(a[["animal_id", "species_id"]], on="animal_id", how="left")


def test_stay_length_beats_species_median(spark, sf001):
    v = _visits(sf001)
    v["days"] = (v.outcome_at.dt.normalize() - v.intake_at.dt.normalize()).dt.days
    closed = v[v.outcome_at.notna() & (v.outcome_at >= v.intake_at)]
    train = closed[closed.intake_at < "2025-01-01"]
    test = closed[(closed.intake_at >= "2025-01-01") & (closed.intake_at < "2026-01-01")]
    med = train.groupby("species_id").days.median()
    base_mae = (test.days - test.species_id.map(med).fillna(train.days.median())).abs().mean()
    pred = jobs.stay_length_model(spark, sf001).toPandas()
    assert (pred.predicted_days >= 0).all()
    m = test.merge(pred, on="visit_id")
    assert len(m) == len(test)
    mae = (m.days - m.predicted_days).abs().mean()
    assert mae < base_mae, (mae, base_mae)


def test_adoption_beats_species_rate(spark, sf001):
    v = _visits(sf001)
    v["y"] = (v.outcome_type == "Adoption").astype(float)
    closed = v[v.outcome_at.notna()]
    train = closed[closed.intake_at < "2025-01-01"]
    test = closed[(closed.intake_at >= "2025-01-01") & (closed.intake_at < "2026-01-01")]
    rate = train.groupby("species_id").y.mean()
    p0 = test.species_id.map(rate).fillna(train.y.mean()).clip(1e-6, 1 - 1e-6)
    base = -(test.y * p0.map(math.log) + (1 - test.y) * (1 - p0).map(math.log)).mean()
    pred = jobs.adoption_outcome_model(spark, sf001).toPandas()
    m = test.merge(pred, on="visit_id")
    p = m.adoption_probability.clip(1e-6, 1 - 1e-6)
    loss = -(m.y * p.map(math.log) + (1 - m.y) * (1 - p).map(math.log)).mean()
    assert loss < base, (loss, base)


def test_complication_risk_auc(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F

    from shelterlens.plans.models import COMPLICATION_LABELS
    from shelterlens.sources.tables import load_tables
    from shelterlens.operators.temporal import band_join
    from shelterlens.plans.clinical import condition_labels

    t = load_tables(spark, sf001)
    s = t.exam_treatment.filter(F.col("treatment_id").between(201, 299))
    comp = t.exam_condition.join(condition_labels(t).filter(F.col("condition").isin(*COMPLICATION_LABELS)),
                                 "condition_id").select("animal_id", "created_at")
    hit = band_join(comp, s.select("exam_treatment_id", "animal_id", "status_at"), "animal_id", "created_at",
                    "status_at", 0, 14).select("exam_treatment_id").distinct().withColumn("label", F.lit(1.0))
    scored = jobs.complication_risk_model(spark, sf001)
    assert scored.filter((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    labelled = scored.join(hit, "exam_treatment_id", "left").fillna(0.0, ["label"])
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(labelled)
    assert auc >= 0.55, auc


def test_stay_length_scores_every_2025_visit(spark, sf001):
    v = _visits(sf001)
    want = set(v[(v.intake_at >= "2025-01-01") & (v.intake_at < "2026-01-01")].visit_id)
    pred = jobs.stay_length_model(spark, sf001).toPandas()
    assert set(pred.visit_id) == want and len(pred) == len(want)
    assert (pred.predicted_days >= 0).all()


def test_adoption_probabilities_cover_2025_intakes(spark, sf001):
    v = _visits(sf001)
    want = set(v[(v.intake_at >= "2025-01-01") & (v.intake_at < "2026-01-01")].visit_id)
    pred = jobs.adoption_outcome_model(spark, sf001).toPandas()
    assert set(pred.visit_id) == want
    assert pred.adoption_probability.between(0, 1).all()
