"""Queries stay exact when one animal owns a third of the rows.

The test copies the sf0.01 tables and reassigns a third of the status, location and visit
rows to one made-up placeholder animal, then compares the skew-sensitive queries with their
SQL statements on that copy.
"""

import os

import pytest

from oracle import assert_same
from shelterlens import jobs

HOT = 1000042
PLANS = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "shelterlens", "plans")


@pytest.fixture(scope="module")
def skewed(sf001, tmp_path_factory):
    import numpy as np
    import pyarrow as pa
    import pyarrow.parquet as pq

    out = tmp_path_factory.mktemp("skewed")
    for f in os.listdir(sf001):
        if not f.endswith(".parquet"):
            continue
        table = pq.read_table(os.path.join(sf001, f))
        name = f[: -len(".parquet")]
        if name in ("status_history", "location_history", "visit", "exam_condition", "exam_treatment"):
            ids = table.column("animal_id").to_numpy(zero_copy_only=False).copy()
            ids[np.arange(len(ids)) % 3 == 0] = HOT
            table = table.set_column(table.schema.get_field_index("animal_id"), "animal_id",
                                     pa.array(ids, type=pa.int64()))
        if name == "animal" and HOT not in set(table.column("animal_id").to_pylist()):
            hot = table.slice(0, 1)
            hot = hot.set_column(hot.schema.get_field_index("animal_id"), "animal_id", pa.array([HOT], pa.int64()))
            table = pa.concat_tables([table, hot])
        pq.write_table(table, os.path.join(out, f))
    return str(out)


@pytest.mark.parametrize("name", ["status_as_of_month", "last_intake_before_month", "location_dwell_days",
                                  "treatment_prior_intake", "custody_episodes", "stay_day_breakdown",
                                  "opening_census", "uri_cases", "same_day_intake_collapse", "animal_timeline"])
def test_hot_animal(spark, skewed, name):
    with open(os.path.join(PLANS, f"{name}.sql")) as fh:
        sql = fh.read()
    assert_same(getattr(jobs, name)(spark, skewed), skewed, sql)


def _joined_rows(df):
    """Rows that all joins of an executed plan put out together."""
    def nodes(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            yield from nodes(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            yield from nodes(node.plan())
        else:
            yield node
            for i in range(node.children().size()):
                yield from nodes(node.children().apply(i))

    df.collect()
    joins = [n for n in nodes(df._jdf.queryExecution().executedPlan()) if "Join" in n.getClass().getSimpleName()]
    assert joins
    return sum(n.metrics().apply("numOutputRows").value() for n in joins)


def _made_up(spark, base, animals, statuses=(), visits=(), moves=(), diagnoses=()):
    from shelterlens.sources.tables import SCHEMAS, Tables

    rows = {"animal": animals, "status_history": statuses, "visit": visits, "location_history": moves, "exam_condition": diagnoses}
    return Tables(spark, base).override(**{k: spark.createDataFrame(list(v), SCHEMAS[k]) for k, v in rows.items()})


def _code(spark, base, code_set, label):
    from shelterlens.sources.tables import Tables

    return Tables(spark, base).code_list.filter(f"code_set = '{code_set}' and label = '{label}'").first()["code_id"]


def test_microseconds_are_exact_in_any_time_zone(spark):
    import datetime as dt

    from pyspark.sql import functions as F
    from shelterlens.functions.columns import at_microseconds, microseconds

    times = [dt.datetime(1, 1, 1), dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(2024, 3, 10, 2, 30, 0, 1), dt.datetime(9999, 12, 31, 23, 59, 59, 999999)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # has no 02:30 on that day of March
    try:
        rows = spark.createDataFrame([(t,) for t in times], "at timestamp_ntz").select("at", microseconds("at").alias("n"), at_microseconds(microseconds("at")).alias("back")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r.n, r.back) for r in rows] == [((t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1), t) for t in times]
