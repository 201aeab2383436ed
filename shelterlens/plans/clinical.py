"""Diagnosis and procedure building blocks: condition counts, diagnosis-intake pairs,
procedure labels, multi-procedure exams, surgery-complication matching and surgeon rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import vocab
from ..functions.columns import as_ntz, day_diff, full_name, impute_sex, month_start, procedure_category, species_group
from ..operators.relational import group_counts
from ..operators.temporal import band_join, earliest_at_or_after, missing_months, spine_of
from ..sources.tables import Tables, animals, codes


def condition_labels(t: Tables) -> DataFrame:
    return codes(t, "condition").select(F.col("code_id").cast("int").alias("condition_id"),
                                        F.col("label").alias("condition"))


def disease_group(label) -> F.Column:
    expr = None
    for g, labels in vocab.DISEASE_GROUPS.items():
        cond = F.col(label).isin(*labels) if isinstance(label, str) else label.isin(*labels)
        expr = F.when(cond, F.lit(g)) if expr is None else expr.when(cond, F.lit(g))
    return expr.otherwise(F.lit("other"))


def monthly_condition_counts(t: Tables) -> DataFrame:
    """Diagnoses per month of entry in the four disease groups and 'other', zero filled for every
    month between the first and last diagnosis."""
    ec = t.exam_condition.select("condition_id", "created_at").join(condition_labels(t), "condition_id", "left")
    ec = ec.withColumn("__g", disease_group("condition"))
    groups = ["diarrhea", "uri", "parvo", "ringworm", "other"]
    counts = ec.groupBy(month_start("created_at").alias("month")).agg(
        *[F.sum(F.when(F.col("__g") == g, 1).otherwise(0)).alias(g) for g in groups])
    months = spine_of(ec, "created_at", "month")
    return (months.join(counts, "month", "left")
            .select("month", *[F.coalesce(F.col(g), F.lit(0)).cast("long").alias(g) for g in groups]))


def disease_free_months(t: Tables) -> DataFrame:
    """The longest runs of months in which no animal of a species had a new diagnosis of an infectious disease. Every
    species with any diagnosis counts, over the months from the first to the last diagnosis of any kind."""
    dx = t.exam_condition.select("animal_id", "condition_id", "created_at").join(condition_labels(t), "condition_id", "left")
    cases = (dx.join(animals(t).select("animal_id", "species"), "animal_id").filter(F.col("species").isNotNull())
             .select(disease_group("condition").alias("disease"), "species", month_start("created_at").alias("month")).distinct())
    diseases = F.explode(F.array(*[F.lit(d) for d in vocab.DISEASE_GROUPS]))
    groups = cases.select("species").distinct().select(diseases.alias("disease"), "species")
    free = missing_months(cases, groups, spine_of(t.exam_condition, "created_at", "month"))
    # Consecutive months keep the same distance from their place in the order.
    place = F.row_number().over(Window.partitionBy("disease", "species").orderBy("month"))
    run = F.add_months("month", -place)
    return (free.withColumn("__run", run).groupBy("disease", "species", "__run")
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").cast("int").alias("months"))
            .drop("__run"))


def diagnosis_intake_pairs(t: Tables, lo: int = 4, hi: int = 365) -> DataFrame:
    """Each diagnosis paired with every intake of the same animal lo to hi calendar days earlier."""
    ec = t.exam_condition.select("exam_condition_id", "animal_id", "created_at")
    v = t.visit.select("visit_id", "animal_id", "intake_at")
    p = band_join(ec, v, "animal_id", "created_at", "intake_at", lo, hi)
    return p.select("exam_condition_id", "visit_id", "animal_id", F.col("day_gap").cast("int").alias("day_gap"))


def procedure_classification(t: Tables) -> DataFrame:
    """Each treatment labelled Spay, Neuter, Dental or Other, with species group and sex imputed
    from the procedure."""
    tr = t.exam_treatment.select("exam_treatment_id", "animal_id", "medication")
    tr = tr.join(animals(t).select("animal_id", "species", "sex"), "animal_id", "left")
    med = F.trim("medication")
    return tr.select("exam_treatment_id", "animal_id", "medication",
                     procedure_category(med).alias("category"),
                     species_group("species").alias("species_group"),
                     impute_sex(F.col("sex"), med).alias("sex"))


def surgical_treatments(t: Tables) -> DataFrame:
    """Treatments whose trimmed medication is a surgical procedure name (treatment codes 201-299)."""
    names = (codes(t, "treatment").filter(F.col("code_id").between(201, 299))
             .select(F.col("label").alias("__name")).distinct())
    tr = t.exam_treatment
    return tr.join(F.broadcast(names), F.trim(tr["medication"]) == F.col("__name"), "left_semi")


def multiple_procedure_exams(t: Tables) -> DataFrame:
    """Surgeries sharing an animal, exam and day with other surgeries, with the group's count."""
    s = surgical_treatments(t).select("exam_treatment_id", "animal_id", "exam_id",
                                      F.to_date("status_at").alias("surgery_date"))
    c = group_counts(s, ["animal_id", "exam_id", "surgery_date"], "num_procedures")
    return (c.filter(F.col("num_procedures") > 1)
            .select("exam_treatment_id", "animal_id", "exam_id", "surgery_date",
                    F.col("num_procedures").cast("int").alias("num_procedures")))


def complication_diagnoses(t: Tables, labels=vocab.ALL_COMPLICATIONS) -> DataFrame:
    return (t.exam_condition.join(condition_labels(t).filter(F.col("condition").isin(*labels)),
                                  "condition_id"))


def surgery_complication_match(t: Tables, lo: int = -2, hi: int = 30) -> DataFrame:
    """Full outer match of surgeries (treatment codes 201-299) and complication diagnoses of the
    same animal entered ``lo`` to ``hi`` days after the surgery day."""
    s = t.exam_treatment.filter(F.col("treatment_id").between(201, 299)) \
        .select("exam_treatment_id", "animal_id", "status_at")
    c = complication_diagnoses(t).select("exam_condition_id", "animal_id", "created_at")
    pairs = band_join(c, s, "animal_id", "created_at", "status_at", lo, hi) \
        .select("exam_treatment_id", "exam_condition_id", "animal_id")
    only_s = s.join(pairs, "exam_treatment_id", "left_anti").select(
        "exam_treatment_id", F.lit(None).cast("long").alias("exam_condition_id"), "animal_id")
    only_c = c.join(pairs, "exam_condition_id", "left_anti").select(
        F.lit(None).cast("long").alias("exam_treatment_id"), "exam_condition_id", "animal_id")
    return (pairs.withColumn("matched", F.lit("both"))
            .unionByName(only_s.withColumn("matched", F.lit("surgery_only")))
            .unionByName(only_c.withColumn("matched", F.lit("complication_only"))))


def staff_names(t: Tables) -> DataFrame:
    return codes(t, "staff").select(F.col("code_id").alias("staff_id"),
                                    full_name(F.col("label"), F.col("label2")).alias("staff_name"))


def followed_by_complication(surgeries: DataFrame, diagnoses: DataFrame, days: int) -> DataFrame:
    """Add ``complicated``: whether the animal's first complication entered on or after the surgery's day came within
    ``days`` calendar days. Only that one is looked up, so no pairs are built."""
    s = surgeries.withColumn("__day", as_ntz(F.to_date("status_at")))
    c = diagnoses.select("animal_id", F.col("created_at").alias("__entered"), F.col("exam_condition_id").alias("__dx"))
    near = earliest_at_or_after(s, c, "animal_id", "__day", "__entered", "__dx", how="left")
    soon = F.coalesce(day_diff("status_at", "__entered") <= days, F.lit(False))
    return near.withColumn("complicated", soon).drop("__day", "__entered", "__dx")


def surgeon_complication_rates(t: Tables, days: int = 14) -> DataFrame:
    """Per surgeon and year: surgeries, those followed by a complication within ``days`` calendar
    days, and their percentage."""
    s = (t.exam_treatment.filter(F.col("treatment_id").between(201, 299) & F.col("performed_by").isNotNull())
         .dropDuplicates(["exam_treatment_id"]).select("animal_id", "performed_by", "status_at"))
    followed = followed_by_complication(s, complication_diagnoses(t), days)
    g = followed.groupBy("performed_by", F.year("status_at").alias("year")).agg(
        F.count(F.lit(1)).alias("surgeries"), F.count_if("complicated").alias("complicated"))
    g = g.join(staff_names(t), g["performed_by"] == F.col("staff_id"), "left")
    return g.select("performed_by", F.col("staff_name").alias("surgeon_name"), F.col("year").cast("int").alias("year"),
                    "surgeries", "complicated",
                    (F.lit(100.0) * F.col("complicated") / F.col("surgeries")).alias("complication_pct"))


def distinct_animals_by_stage_approx(t: Tables, rsd: float = 0.02, exact_below: int = 1000) -> DataFrame:
    """Distinct animals per month of update and stage label.

    Large groups use HyperLogLog++ (relative standard deviation ``rsd``; 0.02 keeps the error
    under 5 % at 95 % confidence) so no per-animal state is shuffled. Groups whose estimate is
    below ``exact_below`` (with a margin for the estimate's error) are recounted exactly from
    their distinct (month, stage, animal) rows; there are at most months x stages such groups
    and each holds fewer than about ``exact_below`` animals."""
    stages = codes(t, "stage").select(F.col("code_id").cast("int").alias("stage_id"), F.col("label").alias("stage"))
    sh = (t.status_history.select("animal_id", "stage_id", "updated_at").join(stages, "stage_id", "left")
          .select(month_start("updated_at").alias("month"), "stage", "animal_id"))
    approx = sh.groupBy("month", "stage").agg(F.approx_count_distinct("animal_id", rsd).alias("__approx"))
    margin = int(exact_below * (1 + 4 * rsd)) + 1
    small = approx.filter(F.col("__approx") < margin).select("month", "stage")
    exact = (sh.join(small, [sh["month"].eqNullSafe(small["month"]), sh["stage"].eqNullSafe(small["stage"])],
                     "left_semi")
             .groupBy("month", "stage").agg(F.countDistinct("animal_id").alias("__exact")))
    out = approx.join(exact, [approx["month"].eqNullSafe(exact["month"]), approx["stage"].eqNullSafe(exact["stage"])],
                      "left")
    return out.select(approx["month"], approx["stage"],
                      F.coalesce(F.col("__exact"), F.col("__approx")).cast("long").alias("animals"))
