"""Surgical and dental complication reports.

Surgeries are listed procedures (trimmed medication names) done in a month [M, E];
complications are diagnoses of the same animal made from two days before that month to
its end, and entered no more than two days before the surgery entry. Pairs join on
(animal, month), so the month is part of every key and all months are computed in one plan.

Off-site rule: a surgery is dropped only when the animal has location history and all
of it is 'Off Site Clinic' (an animal without location rows is kept).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import vocab
from ..functions.columns import (full_name, impute_sex, month_start, procedure_category, report_month,
                                 share_group, species_group)
from ..operators.relational import shares_on_grid
from ..sources.tables import Tables, animals, codes
from .periods import month_add, year_to_date
from .report import Report

DAYS_BEFORE = 2  # a complication may be diagnosed, or entered, this long before the surgery


def _staff(t: Tables, role: str) -> DataFrame:
    return codes(t, "staff").select(F.col("code_id").alias(f"__{role}_id"),
                                    full_name(F.col("label"), F.col("label2")).alias(f"{role}_name"))


def _on_site_animals(t: Tables) -> DataFrame:
    """Animals that are not exclusively off site: no location rows, or at least one row elsewhere."""
    loc = codes(t, "location").select(F.col("code_id").cast("int").alias("location_id"), F.col("label").alias("__loc"))
    off = (t.location_history.join(loc, "location_id", "left")
           .groupBy("animal_id")
           .agg(F.max(F.when(F.col("__loc").eqNullSafe(vocab.OFF_SITE_LOCATION), 0).otherwise(1)).alias("__elsewhere"))
           .filter(F.col("__elsewhere") == 0).select("animal_id"))
    return off


def _procedures(t: Tables, names: list[str], neuter: list[str], dental: list[str], window=None) -> DataFrame:
    """Listed procedures with month, category, species group, imputed sex, staff and site."""
    tr = t.exam_treatment.withColumn("medication", F.trim("medication")).filter(F.col("medication").isin(*names))
    if window is not None:
        lo = dt.datetime.combine(window[0], dt.time())
        hi = dt.datetime.combine(window[1], dt.time()) + dt.timedelta(days=31)
        tr = tr.filter((F.col("status_at") >= F.lit(lo)) & (F.col("status_at") < F.lit(hi)))
    tr = tr.withColumn("report_month", report_month("status_at", "inclusive")).filter(F.col("report_month").isNotNull())
    if window is not None:
        tr = tr.filter(F.col("report_month").between(F.lit(window[0]), F.lit(window[1])))
    tr = tr.join(_on_site_animals(t), "animal_id", "left_anti")
    a = animals(t)
    tr = tr.join(a, "animal_id")
    site = codes(t, "site").select(F.col("code_id").cast("int").alias("site_id"), F.col("label").alias("site"))
    tr = (tr.join(site, "site_id", "left")
          .join(_staff(t, "surgeon"), F.col("performed_by") == F.col("__surgeon_id"), "left")
          .join(_staff(t, "assistant"), F.col("assistant_id") == F.col("__assistant_id"), "left"))
    return tr.select(
        "report_month", "animal_id", "name", "species", species_group("species").alias("species_group"),
        impute_sex(F.col("sex"), F.col("medication")).alias("sex"), "date_of_birth",
        "exam_treatment_id", "exam_id", "medication", procedure_category("medication", neuter, dental).alias("surgery_category"),
        F.col("status_at").alias("surgery_at"), F.to_date("status_at").alias("surgery_date"),
        F.col("created_at").alias("entered_at"), "surgeon_name", "assistant_name", "site")


# The selections below are windows over groups of one animal within one month (a few
# surgeries), so they stay small even for a very busy animal and need no join back.

def _first_per_day(df: DataFrame) -> DataFrame:
    """Earliest treatment per animal, procedure and day (ties: lowest treatment id)."""
    w = Window.partitionBy("report_month", "animal_id", "medication", "surgery_date").orderBy(
        "surgery_at", "exam_treatment_id")
    return df.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def _flag_multiple(df: DataFrame, keys: list[str]) -> DataFrame:
    out = df.withColumn("num_procedures", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return out.withColumn("refined_category", F.when(F.col("num_procedures") > 1, F.lit("Multiple"))
                          .otherwise(F.col("surgery_category")))


def _rank(df: DataFrame) -> DataFrame:
    """Ordinal of each distinct treatment per month, animal and procedure, by time."""
    w = Window.partitionBy("report_month", "animal_id", "medication").orderBy("surgery_at", "exam_treatment_id")
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def surgeries_in_month(t: Tables, window=None) -> DataFrame:
    """Listed surgical procedures per month with category, species group, imputed sex, site and
    staff; several surgeries on one animal, exam and day are labelled 'Multiple' with their count."""
    p = _procedures(t, vocab.SURGERY_PROCEDURES, vocab.NEUTER, vocab.DENTAL_LABELLED, window)
    p = _first_per_day(p)
    p = _flag_multiple(p, ["report_month", "animal_id", "surgery_date", "exam_id"])
    return _rank(p).drop("entered_at")


def _complication_pairs(t: Tables, names, neuter, dental, labels, window=None) -> DataFrame:
    """Surgeries with the complications diagnosed from two days before to the end of their month. A diagnosis
    that two months can claim belongs to the earlier one."""
    before = window and (month_add(window[0], -1), window[1])
    p = _procedures(t, names, neuter, dental, before)
    cond = codes(t, "condition").filter(F.col("label").isin(*labels)).select(
        F.col("code_id").cast("int").alias("condition_id"), F.col("label").alias("complication"))
    own, next_own = month_start("diagnosed_at"), month_start(F.date_add(F.to_date("diagnosed_at"), DAYS_BEFORE))
    dx = (t.exam_condition.filter(F.col("diagnosed_at").isNotNull()).join(cond, "condition_id")
          .withColumn("report_month", F.explode(F.array_distinct(F.array(own, next_own))))
          .select("report_month", "animal_id", "exam_condition_id", "complication",
                  F.col("diagnosed_at").alias("complication_at"), F.col("created_at").alias("__dx_entered")))
    lag = F.datediff(F.to_date("__dx_entered"), F.to_date("entered_at")).cast("int")
    pairs = p.join(dx, ["report_month", "animal_id"]).withColumn("days_after_surgery", lag)
    first = F.min("report_month").over(Window.partitionBy("animal_id", "exam_condition_id"))
    pairs = (pairs.filter(F.col("days_after_surgery") >= -DAYS_BEFORE).withColumn("__first", first)
             .filter(F.col("report_month") == F.col("__first")).drop("__first"))
    return pairs if window is None else pairs.filter(F.col("report_month") >= F.lit(window[0]))


def _lowest_pair(pairs: DataFrame) -> DataFrame:
    """Per month, animal, procedure and complication keep the pair with the lowest
    (treatment id, diagnosis id)."""
    w = Window.partitionBy("report_month", "animal_id", "medication", "complication").orderBy(
        "exam_treatment_id", "exam_condition_id")
    return pairs.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def _one_surgery(pairs: DataFrame) -> DataFrame:
    """The surgery of each month, animal and complication: the one with the smallest lag, then the lowest ids.
    It is 'Multiple' when other surgeries of that day had the same lag."""
    w = Window.partitionBy("report_month", "animal_id", "complication")
    nearest = (pairs.withColumn("__min", F.min("days_after_surgery").over(w))
               .filter(F.col("days_after_surgery") == F.col("__min")).drop("__min"))
    flagged = _flag_multiple(nearest, ["report_month", "animal_id", "complication", "surgery_date"])
    chosen = F.row_number().over(w.orderBy("exam_treatment_id", "exam_condition_id"))
    return flagged.withColumn("__rn", chosen).filter("__rn = 1").drop("__rn")


def surgery_complications(t: Tables, window=None) -> DataFrame:
    """Surgical complications diagnosed from two days before to the end of the surgery month, each
    attributed to one surgery per animal and complication: of the lowest pairs per procedure and
    complication the one with the smallest lag."""
    pairs = _complication_pairs(t, vocab.COMPLICATION_PROCEDURES, vocab.NEUTER[:3], vocab.DENTAL_LABELLED,
                                vocab.SURGICAL_COMPLICATIONS, window)
    return _rank(_one_surgery(_lowest_pair(pairs))).drop("entered_at", "__dx_entered", "num_procedures")


DASHBOARD_COLUMNS = ["animal_id", "surgery_month", "surgery_category", "refined_category", "species_group",
                     "type", "surgery_at", "surgeon_name"]


def complication_dashboard(comps: DataFrame, surgeries: DataFrame) -> DataFrame:
    """One row per animal, surgery month and (unrefined) category: 'Comp' when a complication
    followed, else 'NoComp'. Among rows of the same type the latest surgery wins."""
    def part(df, kind):
        return df.select("animal_id", month_start("surgery_at").alias("surgery_month"), "surgery_category",
                         "refined_category", "species_group", F.lit(kind).alias("type"), "surgery_at",
                         "surgeon_name", "exam_treatment_id")
    rows = part(comps, "Comp").unionByName(part(surgeries, "NoComp"))
    w = Window.partitionBy("animal_id", "surgery_month", "surgery_category").orderBy(
        F.when(F.col("type") == "Comp", 0).otherwise(1), F.col("surgery_at").desc(), F.col("exam_treatment_id").desc(),
        F.col("refined_category"))
    return (rows.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").select(*DASHBOARD_COLUMNS))


def complication_share(dashboard: DataFrame, categories=("Spay", "Neuter"), types=("Comp", "NoComp"),
                       digits: int = 1) -> DataFrame:
    """Percent of surgeries with and without a complication per species group ('cat_dog' or
    'special'), category and month, on the full grid of observed groups, categories and months
    by both types; empty cells are 0."""
    d = (dashboard.filter(F.col("refined_category").isin(*categories))
         .select(share_group("species_group").alias("species_group"), F.col("refined_category").alias("category"),
                 "surgery_month", "type"))
    return shares_on_grid(d, ["species_group", "category", "surgery_month"], "type", types, digits)


def surgical_report(t: Tables, year: int, month: int, full_trailing: bool = False):
    """Year-to-date surgeries and complications, the dashboard over the previous year and the
    current one up to the report month, and the complication share over the trailing window: the
    report month of the previous year plus January to the month before it (or, with
    ``full_trailing``, the 12 months before the report month)."""
    m = dt.date(year, month, 1)
    ytd, last_year, year_ago = year_to_date(year, month), (dt.date(year - 1, 1, 1), dt.date(year - 1, 12, 1)), month_add(m, -12)

    def dashboard(done):  # every selection is per month, so the two years need not be made together
        before = complication_dashboard(surgery_complications(t, last_year), surgeries_in_month(t, last_year))
        return before.unionByName(complication_dashboard(done["complications"], done["surgeries"]))

    trailing = F.col("surgery_month").between(F.lit(year_ago), F.lit(month_add(m, -1)))
    if not full_trailing:
        trailing &= (F.col("surgery_month") >= F.lit(ytd[0])) | (F.col("surgery_month") == F.lit(year_ago))
    return Report("surgical_complication_report", year, month, {
        "surgeries": lambda done: surgeries_in_month(t, ytd), "complications": lambda done: surgery_complications(t, ytd),
        "dashboard": dashboard, "result": lambda done: complication_share(done["dashboard"].filter(trailing))})


def dental_surgeries(t: Tables, window=None) -> DataFrame:
    """Dental procedures per month (the dehiscence repair excluded) with raw species and sex;
    several on one animal and day, in whichever exams, collapse to one row (lowest exam id)
    labelled 'Dental'."""
    names = [n for n in vocab.DENTAL_ALL if n != vocab.DENTAL_REPAIR]
    p = _first_per_day(_procedures(t, names, vocab.NEUTER, vocab.DENTAL_LABELLED, window))
    day = ["report_month", "animal_id", "surgery_date"]
    p = _flag_multiple(p, day).withColumn("refined_category", F.when(F.col("num_procedures") > 1, F.lit("Dental"))
                                          .otherwise(F.col("surgery_category")))
    w = Window.partitionBy(*day).orderBy("exam_id", "surgery_at", "exam_treatment_id")
    return _rank(p.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")).drop("entered_at")


def dental_complications(t: Tables, window=None) -> DataFrame:
    """Dental complications, each attributed to one dental surgery of the month. After the lowest pair
    per procedure and complication, a row is a repeat and goes when the row before it, of the same
    animal and complication by date, lies within 1 day (surgery) and 3 days (diagnosis)."""
    names = [n for n in vocab.DENTAL_ALL if n != vocab.DENTAL_REPAIR]
    pairs = _complication_pairs(t, names, vocab.NEUTER[:3], vocab.DENTAL_LABELLED, vocab.DENTAL_COMPLICATIONS, window)
    w = Window.partitionBy("report_month", "animal_id", "complication").orderBy(
        "complication_at", "surgery_at", "exam_treatment_id", "exam_condition_id")
    def gap(c):
        return F.abs(F.datediff(F.to_date(c), F.lag(F.to_date(c)).over(w)))
    repeat = F.coalesce((gap("surgery_at") <= 1) & (gap("complication_at") <= 3), F.lit(False))
    kept = _lowest_pair(pairs).withColumn("__repeat", repeat).filter(~F.col("__repeat")).drop("__repeat")
    return _rank(_one_surgery(kept)).drop("entered_at", "__dx_entered", "num_procedures")


def dental_report(t: Tables, year: int, month: int):
    """Year-to-date dental surgeries, complications and their dashboard."""
    ytd = year_to_date(year, month)
    return Report("dental_complication_report", year, month, {
        "surgeries": lambda done: dental_surgeries(t, ytd), "complications": lambda done: dental_complications(t, ytd),
        "result": lambda done: complication_dashboard(done["complications"], done["surgeries"])})
