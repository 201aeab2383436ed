"""Surgery waiting time: days from the latest qualifying intake to a spay, neuter or dental
surgery, bucketed against goals, for all months in one plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import vocab
from ..functions.columns import bucket_flag, report_month, week_diff
from ..operators.temporal import month_seq
from ..session import reuse
from ..sources.sinks import read_months, write_months
from ..sources.tables import Tables, animals, codes
from .history import latest_intake_before

INTAKES_SINCE = dt.datetime(2019, 1, 1)
MIN_AGE_WEEKS = 7


def _category() -> F.Column:
    med = F.col("medication")
    expr = None
    for cat, (names, _) in vocab.WAIT_CATEGORIES.items():
        expr = F.when(med.isin(*names), F.lit(cat)) if expr is None else expr.when(med.isin(*names), F.lit(cat))
    return expr


def _goal(category: str = "category") -> F.Column:
    expr = None
    for cat, (_, goal) in vocab.WAIT_CATEGORIES.items():
        c = F.col(category) == cat
        expr = F.when(c, F.lit(goal)) if expr is None else expr.when(c, F.lit(goal))
    return expr


def surgery_waits(t: Tables) -> DataFrame:
    """One row per month, animal and category: the wait in calendar days from the latest
    qualifying intake (since 2019) strictly before the surgery. Surgeries in [M, E) of cats, dogs
    and rabbits aged at least 7 weeks at intake whose animal has an Evaluate or Post -Op status
    row in [M, E); an animal with a Post -Op row is shown at Post -Op, and the earliest surgery
    (then treatment id) of the category is kept."""
    pets = animals(t).filter(F.col("species").isin(*vocab.WAIT_SPECIES) & F.col("date_of_birth").isNotNull())
    tr = (t.exam_treatment.withColumn("medication", F.trim("medication"))
          .withColumn("category", _category()).filter(F.col("category").isNotNull())
          .withColumn("report_month", report_month("status_at", "exclusive"))
          .filter(F.col("report_month").isNotNull())
          .select("exam_treatment_id", "animal_id", "status_at", "category", "report_month"))
    # The as-of lookup runs on the plain treatment rows; animals and stages are joined after it.
    tr = latest_intake_before(t, tr, "status_at", since=INTAKES_SINCE)
    stages = codes(t, "stage").filter(F.col("label").isin(*vocab.WAIT_STAGES)) \
        .select(F.col("code_id").cast("int").alias("stage_id"), F.col("label").alias("__stage"))
    st = (t.status_history.join(stages, "stage_id")
          .withColumn("report_month", report_month("updated_at", "exclusive"))
          .filter(F.col("report_month").isNotNull())
          .groupBy("report_month", "animal_id")
          .agg(F.min(F.when(F.col("__stage") == "Post -Op", F.col("updated_at"))).alias("__post"),
               F.min(F.when(F.col("__stage") == "Evaluate", F.col("updated_at"))).alias("__eval")))
    tr = (tr.join(pets.select("animal_id", "species", "date_of_birth"), "animal_id")
          .join(st, ["report_month", "animal_id"])
          .filter(week_diff("date_of_birth", "intake_at") >= MIN_AGE_WEEKS))
    # One surgery per month, animal and category: a window over one animal's month.
    w = Window.partitionBy("report_month", "animal_id", "category").orderBy("status_at", "exam_treatment_id")
    kept = tr.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1")
    return kept.select(
        "report_month", "animal_id", "species", "category", "intake_at", F.col("status_at").alias("surgery_at"),
        F.datediff(F.to_date("status_at"), F.to_date("intake_at")).cast("int").alias("wait_days"),
        _goal().cast("int").alias("goal_days"), F.lit(f"{MIN_AGE_WEEKS} wks+").alias("age_group"),
        F.when(F.col("__post").isNotNull(), F.lit("Post -Op")).otherwise(F.lit("Evaluate")).alias("stage"),
        F.coalesce("__post", "__eval").alias("stage_at"))


BUCKET_COLUMNS = ["report_month", "animal_id", "species", "category", "wait_days", "goal_days", "lt10", "d10_20", "gt20"]


def wait_buckets(waits: DataFrame) -> DataFrame:
    """Waits with 0/1 flags (<10, 10-20, >20 days) and goals, plus one placeholder per month
    between the first and last month with data and per observed (category, species)."""
    waits = reuse(waits)
    # Month range and observed (category, species) pairs in one small aggregate.
    dims = waits.agg(F.min("report_month").alias("__lo"), F.max("report_month").alias("__hi"),
                     F.collect_set(F.struct("category", "species")).alias("__combos")) \
        .filter(F.col("__lo").isNotNull())
    ph = (dims.withColumn("report_month", F.explode(month_seq(F.col("__lo"), F.col("__hi"))))
          .withColumn("__c", F.explode("__combos"))
          .select("report_month", F.lit(None).cast("long").alias("animal_id"), F.col("__c.species").alias("species"),
                  F.col("__c.category").alias("category"), F.lit(None).cast("int").alias("wait_days")))
    rows = waits.select("report_month", "animal_id", "species", "category", "wait_days").unionByName(ph)
    w = F.col("wait_days")
    return rows.select("report_month", "animal_id", "species", "category", "wait_days",
                       _goal().cast("int").alias("goal_days"),
                       bucket_flag(w < 10).alias("lt10"), bucket_flag(w.between(10, 20)).alias("d10_20"),
                       bucket_flag(w > 20).alias("gt20"))


def wait_time_report(t: Tables, year: int, month: int, full_trailing: bool = False):
    """Year-to-date bucketed waits and the trailing window before the report month."""
    from .periods import trailing, year_to_date
    from .report import Report

    ytd, win = year_to_date(year, month), trailing(year, month, full_trailing)
    within = lambda rows, months: rows.filter(F.col("report_month").between(F.lit(months[0]), F.lit(months[1])))
    buckets = lambda: wait_buckets(surgery_waits(t))

    def before(done):
        if win is None:
            return done["result"].limit(0)
        return within(buckets() if full_trailing else done["result"], win)

    return Report("surgery_wait_time_report", year, month, {"result": lambda done: within(buckets(), ytd), "trailing": before})


FIRST_SNAPSHOT = dt.date(2019, 1, 1)


def last_snapshot(t: Tables) -> DataFrame:
    """The month before the data's last month, as one row ``__end``."""
    return t.visit.agg(F.add_months(F.trunc(F.to_date(F.greatest(F.max("intake_at"), F.max("outcome_at"))), "month"), -1).alias("__end"))


def archive_backfill(t: Tables, path: str) -> DataFrame:
    """Write every snapshot to a partition of its month, replace only these, and return the written rows."""
    months = last_snapshot(t).select(F.explode(month_seq(F.lit(FIRST_SNAPSHOT), F.col("__end"))).alias("snapshot_month"))
    write_months(wait_time_backfill(t), path, "snapshot_month", months)
    return read_months(t.spark, path, ["snapshot_month", *BUCKET_COLUMNS])


def wait_time_backfill(t: Tables, first: dt.date = FIRST_SNAPSHOT, last: dt.date | None = None) -> DataFrame:
    """Every monthly year-to-date snapshot from ``first`` to ``last`` (default: the month before
    the data's last month) in one plan: each bucket row joins the snapshot months of its year at
    or after its own month, so the fan-out is at most 12."""
    buckets = wait_buckets(surgery_waits(t))
    end = last_snapshot(t) if last is None else t.spark.createDataFrame([(last,)], "__end date")
    b = buckets.crossJoin(F.broadcast(end))
    hi = F.least(F.make_date(F.year("report_month"), F.lit(12), F.lit(1)), F.col("__end"))
    b = b.withColumn("snapshot_month", F.explode(month_seq(F.greatest(F.col("report_month"), F.lit(first)), hi)))
    return b.select("snapshot_month", *BUCKET_COLUMNS)


def wait_time_quantiles(waits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile wait (rank error about 1/accuracy) per category and
    year, with the exact count."""
    w = waits.filter(F.col("wait_days").isNotNull())
    q = w.groupBy("category", F.year("report_month").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("wait_days", [0.5, 0.9], accuracy).alias("__q"))
    return q.select("category", F.col("year").cast("int").alias("year"), "n",
                    F.col("__q")[0].cast("int").alias("p50"), F.col("__q")[1].cast("int").alias("p90"))
