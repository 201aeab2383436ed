"""Length of stay for cats and dogs, split into foster and shelter days.

A stay is a visit with a qualifying or missing intake type. It ends at its outcome or,
when the visit has none, at the animal's first adoption release on or after the intake.
Foster days are the calendar days that the stay's location rows place at 'Fosters'; shelter
days are the rest. All months are computed in one plan: a stay ended in a month belongs to
that month; a stay still open at a month end is counted at every month end it spans,
cut at that month end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import as_ntz, canonical_intake, day_diff, month_start
from ..operators.temporal import earliest_at_or_after, month_seq
from ..session import reuse
from ..sources.tables import Tables, animals
from .history import with_foster_days


def stays(t: Tables, species: tuple[str, ...] | None = ("Cat", "Dog")) -> DataFrame:
    """Stays with their end: visit_id, animal_id, name, species, intake_type, intake_at,
    outcome_type, end_at (outcome, else first adoption release on or after intake, else NULL)."""
    v = t.visit.filter(F.col("intake_type").isNull() | canonical_intake("intake_type").isNotNull())
    a = animals(t)
    if species:
        a = a.filter(F.col("species").isin(*species))
    v = v.join(a.select("animal_id", "name", "species"), "animal_id")
    rel = (t.adoption.filter(F.col("release_date").isNotNull()).select("animal_id", "release_date").distinct()
           .withColumn("__rid", F.unix_micros(F.col("release_date").cast("timestamp"))))
    v = earliest_at_or_after(v, rel, "animal_id", "intake_at", "release_date", "__rid", how="left")
    # Ended and in-care stays of a report read the same stays: computed once.
    return reuse(v.select("visit_id", "animal_id", "name", "species", "intake_type", "intake_at", "outcome_type",
                          F.coalesce("outcome_at", "release_date").alias("end_at")))


def foster_days(t: Tables, data_end: dt.datetime | None = None) -> DataFrame:
    """Foster days of every stay (all species), measured from location history up to the stay's
    end, or up to ``data_end`` (default: the extract's last intake or outcome) for open stays."""
    s = stays(t, species=None)
    if data_end is None:
        bound = t.visit.agg(F.greatest(F.max("intake_at"), F.max("outcome_at")).alias("__end"))
        s = s.crossJoin(F.broadcast(bound)).withColumn("__until", F.coalesce("end_at", "__end")).drop("__end")
    else:
        s = s.withColumn("__until", F.coalesce("end_at", F.lit(data_end)))
    s = s.filter(F.col("__until") >= F.col("intake_at"))
    return with_foster_days(t, s.select("visit_id", "animal_id", "intake_at", F.col("__until").alias("until_at")),
                            "intake_at", "until_at")


def los_outcomed(t: Tables, window: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Cats and dogs whose stay ended in the month (calendar days of the end date), with total,
    foster and shelter days; 'New Intake' when the stay also began that month."""
    s = stays(t).filter(F.col("end_at").isNotNull() & (F.col("end_at") >= F.col("intake_at")))
    s = s.withColumn("report_month", month_start("end_at"))
    if window is not None:
        s = s.filter(F.col("report_month").between(F.lit(window[0]), F.lit(window[1])))
    out = with_foster_days(t, s, "intake_at", "end_at")
    total = day_diff("intake_at", "end_at")
    return out.select(
        "report_month", "visit_id", "animal_id", "name", "species", "intake_at",
        F.col("end_at").alias("outcome_at"), F.coalesce("outcome_type", F.lit("No Outcome Yet")).alias("outcome_type"),
        total.cast("int").alias("total_days"), "foster_days",
        (total - F.col("foster_days")).cast("int").alias("shelter_days"),
        F.when(month_start("intake_at") == F.col("report_month"), "New Intake")
        .otherwise("Already in Shelter").alias("stay_type"))


def los_in_care(t: Tables, window: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Cats and dogs still in care at each month end E (intake on or before E, no end or an end
    after E), with the stay measured up to E: total, foster and shelter days so far."""
    last = t.visit.agg(month_start(F.greatest(F.max("intake_at"), F.max("outcome_at"))).alias("__last"))
    s = stays(t).crossJoin(F.broadcast(last))
    hi = F.col("__last")
    if window is not None:
        hi = F.least(hi, F.lit(window[1]))
    lo = month_start("intake_at")
    if window is not None:
        lo = F.greatest(lo, F.lit(window[0]))
    upto = F.when(F.col("end_at").isNull(), hi).otherwise(F.least(hi, month_start("end_at")))
    s = s.withColumn("report_month", F.explode(month_seq(lo, upto)))
    e = as_ntz(F.last_day("report_month"))
    s = (s.withColumn("__e", e)
         .filter((F.col("intake_at") <= F.col("__e")) & (F.col("end_at").isNull() | (F.col("end_at") > F.col("__e")))))
    out = with_foster_days(t, s, "intake_at", "__e")
    total = day_diff("intake_at", "__e")
    return out.select(
        "report_month", "visit_id", "animal_id", "name", "species", "intake_at",
        F.col("__e").alias("measured_to"), total.cast("int").alias("total_days"),
        "foster_days",
        (total - F.col("foster_days")).cast("int").alias("shelter_days"),
        F.when(month_start("intake_at") == F.col("report_month"), "New Intake")
        .otherwise("Already in Shelter").alias("stay_type"))


def los_report(t: Tables, year: int, month: int):
    """Year-to-date outcomed and in-care stays, stacked with a stay_status column."""
    from .periods import year_to_date
    from .report import Report

    ytd = year_to_date(year, month)

    def stacked(done):
        care = (done["in_care"].withColumnRenamed("measured_to", "outcome_at")
                .withColumn("outcome_type", F.lit(None).cast("string")).withColumn("stay_status", F.lit("In Care")))
        return done["outcomed"].withColumn("stay_status", F.lit("Outcomed")).unionByName(care)

    return Report("length_of_stay_report", year, month, {
        "outcomed": lambda done: los_outcomed(t, ytd), "in_care": lambda done: los_in_care(t, ytd), "result": stacked})
