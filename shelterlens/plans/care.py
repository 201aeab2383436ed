"""Care during a stay: core vaccines given at intake and what they prevent, how long animals remain in each care stage,
and who still waits for surgery."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import vocab
from ..functions.columns import as_ntz, canonical_intake, day_diff, life_stage, month_start
from ..operators.sequence import next_row, previous_row
from ..operators.temporal import earliest_at_or_after, month_seq
from ..sources.tables import Tables, animals, codes
from .clinical import condition_labels, disease_group
from .flow import DATA_END


def _intake_doses(t: Tables) -> DataFrame:
    """Qualifying intakes of cats and dogs that don't end before they begin, with ``given`` (a core vaccine during the
    stay) and ``on_time`` (on the intake day or the next)."""
    pets = animals(t).select("animal_id", "species", "date_of_birth").filter(F.col("species").isin(*vocab.CORE_VACCINES))
    visits = t.visit.filter(canonical_intake("intake_type").isNotNull() & (F.col("outcome_at").isNull() | (F.col("outcome_at") >= F.col("intake_at"))))
    visits = visits.join(pets, "animal_id").select("animal_id", "species", "date_of_birth", as_ntz("intake_at").alias("intake_day"),
                                                   as_ntz("outcome_at").alias("outcome_day"))
    core = reduce(or_, [(F.col("species") == s) & (F.col("label") == v) for s, v in vocab.CORE_VACCINES.items()])
    labels = codes(t, "treatment").select(F.col("code_id").cast("int").alias("treatment_id"), "label").filter(F.col("label").isin(*vocab.CORE_VACCINES.values()))
    doses = (t.exam_treatment.join(labels, "treatment_id").join(pets, "animal_id").filter(core)
             .select("animal_id", as_ntz("status_at").alias("dose_day"), F.col("exam_treatment_id").alias("dose_id")))
    first = earliest_at_or_after(visits, doses, "animal_id", "intake_day", "dose_day", "dose_id", how="left")
    given = F.col("dose_day").isNotNull() & (F.col("outcome_day").isNull() | (F.col("dose_day") <= F.col("outcome_day")))
    return first.withColumn("given", given).withColumn("on_time", F.col("given") & (day_diff("intake_day", "dose_day") <= 1)).drop(
        "outcome_day", "dose_day", "dose_id")


def intake_vaccination_report(t: Tables) -> DataFrame:
    """Per month of intake and species: cats and dogs that got their core vaccine on time, later in the stay, or not at all."""
    return (_intake_doses(t).groupBy(month_start("intake_day").alias("month"), "species")
            .agg(F.count("*").alias("intakes"), F.count_if("on_time").alias("on_time"),
                 F.count_if(F.col("given") & ~F.col("on_time")).alias("late"), F.count_if(~F.col("given")).alias("missed"))
            .withColumn("on_time_pct", 100 * F.col("on_time") / F.col("intakes")))


def vaccine_protection_study(t: Tables) -> DataFrame:
    """Parvovirus among animals vaccinated at intake and the others, by species and life stage.

    An animal is ill if diagnosed within 4 to 365 days after the intake day; those diagnosed earlier were infected before
    and are left out. The risk ratio compares intakes of one month with each other, as both the share of vaccinated
    animals and the spread of the disease change over time (Mantel-Haenszel weights)."""
    parvo = (t.exam_condition.join(condition_labels(t), "condition_id").filter(disease_group("condition") == "parvo")
             .select("animal_id", as_ntz("created_at").alias("found_on"), F.col("exam_condition_id").alias("found_id")))
    seen = earliest_at_or_after(_intake_doses(t), parvo, "animal_id", "intake_day", "found_on", "found_id", how="left")
    gap = day_diff("intake_day", "found_on")
    lo, hi = vocab.DISEASES["parvo"]["case_band"]
    stage = F.when(F.col("date_of_birth").isNull(), "Unknown").otherwise(life_stage("date_of_birth", "intake_day", "species"))
    kept = seen.filter(gap.isNull() | (gap >= lo)).withColumn("ill", F.coalesce(gap <= hi, F.lit(False))).withColumn("life_stage", stage)
    months = kept.groupBy("species", "life_stage", month_start("intake_day").alias("month")).agg(
        F.count_if("on_time").alias("v"), F.count_if(F.col("on_time") & F.col("ill")).alias("a"),
        F.count_if(~F.col("on_time")).alias("u"), F.count_if(~F.col("on_time") & F.col("ill")).alias("b"))
    every = F.col("v") + F.col("u")
    exposed, others = F.sum(F.col("a") * F.col("u") / every), F.sum(F.col("b") * F.col("v") / every)
    return months.groupBy("species", "life_stage").agg(
        F.sum("v").alias("vaccinated"), F.sum("a").alias("vaccinated_ill"), F.sum("u").alias("unvaccinated"),
        F.sum("b").alias("unvaccinated_ill"), F.when(others > 0, exposed / others).alias("risk_ratio"))


STAGE_ORDER = ["rank", "stage_id"]


def _stage_rows(t: Tables) -> DataFrame:
    """Distinct status rows; ``STAGE_ORDER`` puts those of one instant in order, and active ones have rank 2."""
    rank = F.when(F.col("status") == "A", 2).when(F.col("status") == "I", 1).otherwise(0)
    return t.status_history.select("animal_id", "updated_at", rank.alias("rank"), "stage_id").distinct()


def stage_bottlenecks(t: Tables) -> DataFrame:
    """Spells in each care stage by what followed them, with total and median days.

    A spell is an unbroken run of an animal's active rows of one stage and ends at its next other row; the last spell
    of an animal has no known end. Rows of one instant come in the order unknown, inactive, active, then by stage."""
    order, rows = STAGE_ORDER, _stage_rows(t)
    goes_on = (F.col("rank") == 2) & (F.col("previous_rank") == 2) & (F.col("previous_stage_id") == F.col("stage_id"))
    # Without the rows that only continue a spell, the row after its first one is the row that ended it.
    changes = (previous_row(rows, ["animal_id"], "updated_at", order, order)
               .filter(~F.coalesce(goes_on, F.lit(False))).select(*rows.columns))
    spells = next_row(changes, ["animal_id"], "updated_at", order, order).filter("rank = 2")
    stages = codes(t, "stage").select(F.col("code_id").cast("int").alias("stage_id"), F.col("label").alias("stage"))
    named = (spells.join(stages, "stage_id", "left")
             .join(stages.select(F.col("stage_id").alias("next_stage_id"), F.col("stage").alias("__next")), "next_stage_id", "left"))
    following = (F.when(F.col("next_rank").isNull(), "No further row").when(F.col("next_rank") == 2, F.coalesce("__next", F.lit("Unknown")))
                 .otherwise("Inactive"))
    days = day_diff("updated_at", "next_updated_at")
    return named.groupBy(F.coalesce("stage", F.lit("Unknown")).alias("stage"), following.alias("next_stage")).agg(
        F.count("*").alias("spells"), F.sum(days).alias("total_days"), F.median(days).alias("median_days"))


def surgery_backlog(t: Tables, last_day: dt.date = DATA_END) -> DataFrame:
    """Animals whose last status row at a month's end, at most a year old, says that they need surgery, with the start
    of that unbroken wait. Animals without a record are left out."""
    stages = codes(t, "stage").select(F.col("code_id").cast("int").alias("stage_id"), "label")
    needed = (F.col("rank") == 2) & F.coalesce(F.col("label") == vocab.SURGERY_STAGE, F.lit(False))
    rows = _stage_rows(t).join(stages, "stage_id", "left").withColumn("waiting", needed).drop("label")

    def month_ends(df, longest=None):
        """The months at whose end a row is the latest, for at most ``longest`` days."""
        until = F.coalesce(F.date_sub(F.to_date("next_updated_at"), 1), F.lit(last_day))
        if longest:
            until = F.least(until, F.date_add(F.to_date("updated_at"), longest))
        until = F.least(until, F.lit(last_day))
        return (df.withColumn("report_month", F.explode(month_seq(month_start("updated_at"), F.trunc(until, "month"))))
                .filter(F.last_day("report_month") <= until))

    latest = month_ends(next_row(rows, ["animal_id"], "updated_at", STAGE_ORDER).filter("waiting"), longest=365)
    changes = previous_row(rows, ["animal_id"], "updated_at", STAGE_ORDER, ["waiting"])
    changes = changes.filter(~(F.col("waiting") & F.coalesce("previous_waiting", F.lit(False)))).select(*rows.columns)
    waits = month_ends(next_row(changes, ["animal_id"], "updated_at", STAGE_ORDER).filter("waiting"))
    return (waits.join(latest.select("animal_id", "report_month"), ["animal_id", "report_month"])
            .join(animals(t).select("animal_id", "species"), "animal_id")
            .select("report_month", "animal_id", "species", F.col("updated_at").alias("waiting_since"),
                    F.datediff(F.last_day("report_month"), F.to_date("updated_at")).alias("days_waiting")))
