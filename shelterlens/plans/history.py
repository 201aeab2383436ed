"""Point-in-time views of the status, location and visit histories.

These are the reusable temporal questions behind the reports: what an animal's state
was at each month start, its latest intake before a month, how long each location
row lasted, how repeat visits merge into custody episodes, and one ordered timeline
per animal. All months are computed in one plan; rows are exploded only to the
bounded set of months they can affect, after pre-aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import canonical_intake, day_diff, month_start
from ..operators.sequence import merge_intervals, next_row, sequence_number
from ..operators.temporal import latest_before, month_seq
from ..sources.tables import Tables, codes, labelled

DATA_END = dt.date(2025, 12, 31)


def _bounds(df: DataFrame, col: str) -> DataFrame:
    return df.agg(month_start(F.min(col)).alias("__first"), month_start(F.max(col)).alias("__last"))


def status_as_of_month(t: Tables) -> DataFrame:
    """For every month start M in the data's range, each animal's distinct status rows at its
    latest instant in (M - 1 year, M]; ties at that instant are all kept.

    An instant u covers exactly the 12 month starts [ceil_month(u), ceil_month(u) + 11 months],
    so instants are first reduced to the latest per (animal, first covered month) and only
    those are exploded: the fan-out is bounded by months, not by rows.
    """
    sh = t.status_history
    first_cover = F.when(F.col("updated_at") == F.to_timestamp_ntz(F.trunc(F.to_date("updated_at"), "month").cast("string")),
                         F.trunc(F.to_date("updated_at"), "month")) \
        .otherwise(F.add_months(F.trunc(F.to_date("updated_at"), "month"), 1))
    latest = (sh.groupBy("animal_id", first_cover.alias("__c")).agg(F.max("updated_at").alias("__u")))
    b = _bounds(sh, "updated_at")
    months = (latest.crossJoin(F.broadcast(b))
              .withColumn("month_start", F.explode(month_seq(F.col("__c"), F.least(F.add_months("__c", 11), F.col("__last")))))
              .groupBy("month_start", "animal_id").agg(F.max("__u").alias("updated_at")))
    rows = sh.distinct()
    return (months.join(rows, ["animal_id", "updated_at"])
            .select("month_start", "animal_id", "stage_id", "status", "updated_at", "operation_primary_id"))


def last_intake_before_month(t: Tables, until: DataFrame | None = None) -> DataFrame:
    """For every month start M in the data's range and every animal with an intake before M:
    the latest intake_at before M and its visit (smallest visit_id on ties).

    ``until``: optional one-row frame whose ``__last`` column is the last month start to emit
    (default: the month of the latest intake).
    """
    v = t.visit.select("animal_id", "visit_id", "intake_at").filter(F.col("intake_at").isNotNull())
    per_month = (v.groupBy("animal_id", month_start("intake_at").alias("__m"))
                 .agg(F.max(F.struct(F.col("intake_at"), (-F.col("visit_id")).alias("nid"))).alias("__p")))
    w = Window.partitionBy("animal_id").orderBy("__m")
    b = _bounds(v, "intake_at") if until is None else until.select("__last")
    per_month = per_month.withColumn("__next", F.lead("__m").over(w)).crossJoin(F.broadcast(b))
    upto = F.coalesce(F.col("__next"), F.col("__last"))
    out = per_month.withColumn("month_start", F.explode(month_seq(F.add_months("__m", 1),
                                                                  F.least(upto, F.col("__last")))))
    return out.select("month_start", "animal_id", F.col("__p.intake_at").alias("intake_at"),
                      (-F.col("__p.nid")).alias("visit_id"))


def latest_intake_before(t: Tables, events: DataFrame, event_ts: str, qualifying_only: bool = True,
                         since=None) -> DataFrame:
    """As-of join: each event row gets the animal's latest intake strictly
    before ``event_ts`` (ties: smallest visit_id) as ``visit_id``, ``intake_at``, ``intake_type``."""
    v = t.visit
    if qualifying_only:
        v = v.filter(canonical_intake("intake_type").isNotNull())
    if since is not None:
        v = v.filter(F.col("intake_at") >= F.lit(since))
    v = v.select("animal_id", "visit_id", "intake_at", "intake_type")
    return latest_before(events, v, "animal_id", event_ts, "intake_at", "visit_id", ["intake_type"])


def treatment_prior_intake(t: Tables) -> DataFrame:
    """Each treatment with the animal's latest qualifying intake strictly before it."""
    tr = t.exam_treatment.select("exam_treatment_id", "animal_id", "status_at")
    out = latest_intake_before(t, tr, "status_at")
    return out.select("exam_treatment_id", "animal_id", "status_at", "visit_id", "intake_at")


def location_dwell_days(t: Tables, end: dt.date = DATA_END) -> DataFrame:
    """Days each distinct location row lasted until the animal's next row (in time, then
    location id order), or until ``end`` for the last row."""
    lh = t.location_history.distinct()
    n = next_row(lh, ["animal_id"], "updated_at", ["location_id"])
    until = F.coalesce(F.to_date("next_updated_at"), F.lit(end))
    return n.select("animal_id", "location_id", "updated_at",
                    F.datediff(until, F.to_date("updated_at")).cast("int").alias("dwell_days"))


def same_day_intake_collapse(t: Tables) -> DataFrame:
    """Per animal and intake day, the earliest visit (ties: smallest visit_id) and how many other
    visits that day were collapsed into it."""
    v = t.visit.filter(F.col("intake_at").isNotNull())
    g = (v.groupBy("animal_id", F.to_date("intake_at").alias("intake_date"))
         .agg(F.min(F.struct("intake_at", "visit_id")).alias("__k"), F.count(F.lit(1)).alias("__n")))
    return g.select(F.col("__k.visit_id").alias("visit_id"), "animal_id", "intake_date",
                    F.col("__k.intake_at").alias("intake_at"),
                    (F.col("__n") - 1).cast("int").alias("dropped_visits"))


def custody_episodes(t: Tables, open_end: dt.datetime = dt.datetime(2025, 12, 31, 23, 59)) -> DataFrame:
    """Merge each animal's overlapping visits, or visits starting within one day after an
    earlier visit's end, into continuous custody episodes."""
    v = (t.visit.select("animal_id", "intake_at", F.coalesce("outcome_at", F.lit(open_end)).alias("end_at"))
         .filter(F.col("intake_at") <= F.col("end_at")))
    ep = merge_intervals(v, ["animal_id"], "intake_at", "end_at", gap=F.expr("INTERVAL 1 DAY"), count_name="visits")
    return ep.select("animal_id", F.col("intake_at").alias("episode_start"),
                     F.col("end_at").alias("episode_end"), F.col("visits").cast("int").alias("visits"))


_KIND_ORDER = ["intake", "outcome", "diagnosis", "treatment", "status", "location", "euthanasia", "adoption"]


def animal_timeline(t: Tables) -> DataFrame:
    """One ordered event list per animal: intakes, outcomes, diagnoses, treatments, status and
    location changes, euthanasia and adoption records; ``seq`` numbers them by time, then kind,
    then detail."""
    def ev(df, ts, kind, detail):
        return df.select("animal_id", F.col(ts).alias("event_at"), F.lit(kind).alias("kind"),
                         (detail if detail is not None else F.lit(None)).cast("string").alias("detail"))

    v = t.visit
    cond = labelled(t.exam_condition.distinct(), t, "condition", "condition_id", "__label")
    stat = labelled(t.status_history.distinct(), t, "stage", "stage_id", "__label")
    loc = labelled(t.location_history.distinct(), t, "location", "location_id", "__label")
    events = (ev(v, "intake_at", "intake", F.col("intake_type"))
              .unionByName(ev(v.filter(F.col("outcome_at").isNotNull()), "outcome_at", "outcome", F.col("outcome_type")))
              .unionByName(ev(cond, "created_at", "diagnosis", F.col("__label")))
              .unionByName(ev(t.exam_treatment.distinct(), "status_at", "treatment", F.col("medication")))
              .unionByName(ev(stat, "updated_at", "status", F.col("__label")))
              .unionByName(ev(loc, "updated_at", "location", F.col("__label")))
              .unionByName(ev(t.euthanasia.distinct(), "created_at", "euthanasia", None))
              .unionByName(ev(t.adoption.distinct().filter(F.col("release_date").isNotNull()),
                              "release_date", "adoption", None)))
    events = events.filter(F.col("event_at").isNotNull())
    kind_rank = F.array_position(F.array(*[F.lit(k) for k in _KIND_ORDER]), F.col("kind"))
    out = sequence_number(events, ["animal_id"], "event_at", [kind_rank, F.col("detail").asc_nulls_last()])
    return out.select("animal_id", "seq", "event_at", "kind", "detail")


def stay_day_breakdown(t: Tables) -> DataFrame:
    """For each closed stay: total calendar days, days in foster care and days in the shelter.

    Location rows inside [intake_at, outcome_at) form spans lasting until the next such row of
    the stay or the outcome; Fosters spans count as foster days."""
    v = (t.visit.filter(F.col("outcome_at").isNotNull() & (F.col("outcome_at") >= F.col("intake_at")))
         .select("visit_id", "animal_id", "intake_at", "outcome_at"))
    total = day_diff("intake_at", "outcome_at")
    return with_foster_days(t, v, "intake_at", "outcome_at").select(
        "visit_id", "animal_id", "intake_at", "outcome_at", total.cast("int").alias("total_days"),
        "foster_days", (total - F.col("foster_days")).cast("int").alias("shelter_days"))


def foster_totals(t: Tables) -> DataFrame:
    """One row per animal and day with location rows: first_at and last_at of the day, whether its last row is at
    'Fosters', and the animal's foster days before that day and through to its next one. Only a day's last row can
    last into another calendar day, so the days between two of these rows belong to it."""
    places = codes(t, "location").select(F.col("code_id").cast("int").alias("location_id"), "label")
    days = t.location_history.groupBy("animal_id", F.to_date("updated_at").alias("day")).agg(
        F.min("updated_at").alias("first_at"), F.max(F.struct("updated_at", "location_id")).alias("__last"))
    days = (days.select("animal_id", "day", "first_at", F.col("__last.updated_at").alias("last_at"), "__last.location_id")
            .join(places, "location_id", "left").withColumn("in_foster", F.col("label").eqNullSafe("Fosters")))
    by_day = Window.partitionBy("animal_id").orderBy("day")
    days = days.withColumn("__days", F.when(F.col("in_foster"), F.coalesce(day_diff("day", F.lead("day").over(by_day)), F.lit(0))).otherwise(0))
    through = F.sum("__days").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return days.select("animal_id", "first_at", "last_at", "in_foster", (through - F.col("__days")).alias("before"), through.alias("through"))


def with_foster_days(t: Tables, stays: DataFrame, start: str, end: str) -> DataFrame:
    """Add ``foster_days``: calendar days in foster care between ``start`` and ``end``, by the location rows of the
    animal in [start, end). Days before the first of these rows count as shelter days. Equal rows of ``stays`` become one.

    The animal's running total of foster days is looked up at both ends, so a stay meets two days of its history
    however long that is."""
    probe = F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(False).alias("last")),
                              F.struct(F.col(end).alias("at"), F.lit(True).alias("last"))))
    probes = (stays.select(F.struct(*stays.columns).alias("__stay"), "animal_id", probe.alias("__probe"))
              .select("__stay", "animal_id", F.col("__probe.at").alias("__at"), F.col("__probe.last").alias("__last")))
    totals = foster_totals(t).withColumn("__one", F.lit(0))
    seen = latest_before(probes, totals, "animal_id", "__at", "first_at", "__one", ["last_at", "in_foster", "before", "through"], how="left")
    day = F.struct("first_at", "last_at", "in_foster", "before", "through")
    ends = seen.groupBy("__stay").agg(F.max(F.when(F.col("__last"), day)).alias("__b"), F.max(F.when(~F.col("__last"), day)).alias("__a"))
    # Foster days before the first location row of the stay, which may be on the day that the stay begins.
    earlier = F.when(F.col("__a.last_at") >= F.col(start), F.col("__a.before")).otherwise(F.coalesce("__a.through", F.lit(0)))
    until = F.col("__b.before") + F.when(F.col("__b.in_foster"), day_diff(F.col("__b.first_at"), F.col(end))).otherwise(0)
    inside = (day_diff(start, end) > 0) & (F.col("__b.last_at") >= F.col(start))
    return (ends.select("__stay.*", "__a", "__b")
            .withColumn("foster_days", F.when(inside, until - earlier).otherwise(0).cast("int")).drop("__a", "__b"))
