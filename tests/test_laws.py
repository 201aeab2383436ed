"""Laws the loosely specified reports must keep, checked on the regular and odd tables."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelterlens import jobs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stay_days_add_up(spark, request, folder):
    base = request.getfixturevalue(folder)
    for name in ["los_outcomed", "los_in_care", "length_of_stay_report", "stay_day_breakdown"]:
        df = getattr(jobs, name)(spark, base)
        assert df.filter(F.col("foster_days") + F.col("shelter_days") != F.col("total_days")).count() == 0, name
        assert df.filter(F.col("foster_days") < 0).count() == 0, name


def test_foster_days_agree_with_stay_breakdown(spark, sf001):
    closed = jobs.stay_day_breakdown(spark, sf001).select("visit_id", F.col("foster_days").alias("b"))
    fd = jobs.foster_days(spark, sf001).join(closed, "visit_id")
    assert fd.count() > 0
    assert fd.filter(F.col("foster_days") != F.col("b")).count() == 0


@pytest.mark.parametrize("name", ["complication_share", "clinic_complication_share"])
def test_shares_sum_to_100(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    sums = (df.groupBy("species_group", "category", "surgery_month").agg(F.sum("percentage").alias("s"))
            .filter(F.col("s") > 0).collect())
    assert sums and all(abs(r.s - 100.0) <= 0.1 for r in sums)


def test_multiple_label_matches_group_size(spark, sf001):
    df = jobs.surgeries_in_month(spark, sf001)
    bad = df.filter((F.col("refined_category") == "Multiple") != (F.col("num_procedures") > 1))
    assert df.count() > 0 and bad.count() == 0
    keys = ["report_month", "animal_id", "surgery_date", "exam_id"]
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max("num_procedures").alias("m"))
    assert sizes.filter(F.col("n") != F.col("m")).count() == 0


def test_dashboard_has_one_row_per_key_and_comp_wins(spark, sf001):
    dash = jobs.complication_dashboard(spark, sf001)
    keys = ["animal_id", "surgery_month", "surgery_category"]
    assert dash.groupBy(*keys).count().filter("count > 1").count() == 0
    comps = jobs.surgery_complications(spark, sf001).select(
        "animal_id", F.trunc("report_month", "month").alias("surgery_month"), "surgery_category").distinct()
    joined = comps.join(dash, keys)
    assert joined.count() == comps.count()
    assert joined.filter(F.col("type") != "Comp").count() == 0


def test_incidence_forecast_is_exponential_smoothing(spark, sf001):
    got = jobs.incidence_forecast(spark, sf001).toPandas()
    counts = jobs.monthly_condition_counts(spark, sf001).toPandas().sort_values("month")
    for disease in ["uri", "diarrhea"]:
        x = counts[disease].astype(float).tolist()
        level = x[0]
        expected = {}
        for i, v in enumerate(x):
            level = v if i == 0 else 0.5 * v + 0.5 * level
            nxt = (pd.Timestamp(counts.month.iloc[i]) + pd.DateOffset(months=1)).date()
            expected[nxt] = level
        rows = got[got.disease == disease]
        assert len(rows) == len(x)
        for r in rows.itertuples():
            # The forecast is published rounded to 3 places.
            assert abs(r.forecast - expected[r.month]) <= 0.0005 + 1e-9


def test_invoice_matcher_catches_variants(spark):
    from shelterlens.plans.clinic import invoice_surgery_matcher

    # Made-up product names for the test.
    names = ["Feline Spay", "spay - dog (community)", "OHE canine", "Cat castration", "neuter - cat",
             "COHAT Grade 2", "Dental extraction x3", "Spay/Neuter Add-on: Pain Pack", "Office Exam", None]
    inv = spark.createDataFrame([(n,) for n in names], "product_name string")
    got = {r.product_name: (r.rule_type, r.matched_type) for r in invoice_surgery_matcher(inv).collect()}
    assert got["Feline Spay"] == ("Spay", "Spay")
    assert got["spay - dog (community)"][1] == "Spay" and got["OHE canine"][1] == "Spay"
    assert got["Cat castration"][1] == "Neuter" and got["neuter - cat"] == ("Other", "Neuter")
    assert got["Dental extraction x3"][1] == "Dental" and got["COHAT Grade 2"] == ("Dental", "Dental")
    assert got["Spay/Neuter Add-on: Pain Pack"] == ("Neuter", "Other")
    assert got["Office Exam"] == ("Other", "Other") and None not in got


def test_kitten_rate_from_cohort(spark, sf001):
    cohort = jobs.kitten_cohort(spark, sf001).toPandas()
    rate = jobs.kitten_mortality_rate(spark, sf001).toPandas()
    cohort["group"] = cohort.age_band.map({"0-2 wks": "0-2 wks", "3-6 wks": "3-12 wks", "7-12 wks": "3-12 wks"})
    for r in rate.itertuples():
        g = cohort[(cohort.report_month == r.report_month) & (cohort.group == r.age_group)]
        dead = g[g.outcome.isin(["Died", "Euthanised"])].weight.sum()
        alive = g[g.outcome == "Alive"].weight.sum()
        assert (r.deceased, r.alive) == (dead, alive)


def test_wait_backfill_snapshots_are_year_to_date(spark, sf001):
    b = jobs.wait_time_backfill(spark, sf001)
    bad = b.filter((F.year("snapshot_month") != F.year("report_month")) | (F.col("report_month") > F.col("snapshot_month"))
                   | (F.col("snapshot_month") < F.lit("2019-01-01").cast("date")))
    assert b.count() > 0 and bad.count() == 0
    assert os.path.isdir(sf001)
