"""Public clinic complication report from the clinic's patient and invoice exports.

Invoice lines for spays, neuters and dentals are kept once per patient and surgery type,
with the staff member (or the case owner) required; trap-neuter-return patients, support
lines and pre-anesthetic lines are left out. Each surgery carries the patient's master
problems from the patient export, classified into complication classes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import vocab
from ..operators.relational import shares_on_grid
from ..sources.exports import ingest_invoices
from ..sources.tables import Tables


def _not_matching(c: str, pattern: str) -> F.Column:
    """Drop regex matches, keep NULLs."""
    return ~F.coalesce(F.col(c).rlike(pattern), F.lit(False))


def patient_problems(patients: DataFrame) -> DataFrame:
    """Master problems per animal code, from patients that are not trap-neuter-return or
    'Queensv' records and that have problems on file; repeated export rows collapse, and a code
    with several rows takes the one with the latest visit."""
    p = patients
    for pat in vocab.CLINIC_PATIENT_EXCLUDE:
        p = p.filter(_not_matching("animal_name", pat))
    p = p.filter(F.col("master_problems").isNotNull())
    return (p.groupBy(F.col("animal_code").cast("string").alias("animal_code"))
            .agg(F.max(F.struct(F.coalesce("last_visit", F.lit("")), F.col("master_problems"))).alias("__p"))
            .select("animal_code", F.col("__p.master_problems").alias("master_problems")))


def _surgery_type(product: str = "product_name") -> F.Column:
    expr = F.lit("Other")
    for pattern, label in vocab.CLINIC_PRODUCT_RULES:
        expr = F.when(F.coalesce(F.col(product).contains(pattern), F.lit(False)), F.lit(label)).otherwise(expr)
    return expr


def _comp_class(problems: str = "master_problems") -> F.Column:
    mp = F.col(problems)
    return (F.when(mp == vocab.CLINIC_NO_PROBLEM, F.lit("No Comp"))
            .when(mp.isin(*vocab.CLINIC_ANEST_PROBLEMS), F.lit("Anest"))
            .when(mp.isin(*vocab.CLINIC_MULTIPLE_PROBLEMS), F.lit("Multiple"))
            .when(mp.isin(*vocab.CLINIC_SIC_PROBLEMS), F.lit("SIC"))
            .otherwise(F.lit("Others")))


def clinic_surgeries(invoices: DataFrame, patients: DataFrame) -> DataFrame:
    """Spay, neuter and dental invoice lines, one per patient and surgery type (the earliest
    line), with the patient's master problems ('No Complications' when none) and class.

    ``invoices`` are parsed lines (``invoice_at`` instead of the text date)."""
    inv = invoices.filter(_not_matching("patient_name", vocab.CLINIC_TNR_PATTERN))
    inv = inv.filter(_not_matching("product_name", f"{vocab.CLINIC_TNR_PATTERN}|{vocab.CLINIC_NO_SURGERY_PATTERN}"))
    inv = inv.withColumn("staff", F.coalesce("staff_member", "case_owner")).filter(F.col("staff").isNotNull())
    inv = inv.withColumn("surgery_type", _surgery_type()).filter(F.col("surgery_type") != "Other")
    inv = inv.filter(~F.col("staff").eqNullSafe(vocab.CLINIC_SUPPORT_STAFF))
    inv = inv.filter(~F.col("business_name").eqNullSafe(vocab.CLINIC_SUPPORT_BUSINESS))
    inv = inv.withColumn("animal_code", F.col("animal_code").cast("string"))
    # First line per patient and type: an aggregate (combined map-side), since one code such as a
    # colony record can carry very many lines.
    order = ["invoice_at", "source_file", "department", "business_name", "patient_name", "species", "product_name",
             "staff"]
    rest = [c for c in inv.columns if c not in order + ["animal_code", "surgery_type"]]
    first = (inv.groupBy("animal_code", "surgery_type")
             .agg(F.min(F.struct(*[F.col(c) for c in order + rest])).alias("__f"))
             .select("animal_code", "surgery_type", *[F.col(f"__f.{c}").alias(c) for c in order + rest]))
    out = first.join(patient_problems(patients), "animal_code", "left").withColumn(
        "master_problems", F.coalesce("master_problems", F.lit(vocab.CLINIC_NO_PROBLEM)))
    out = out.withColumn("comp", _comp_class())
    return out.select("invoice_at", "department", "business_name", "animal_code", "patient_name", "species",
                      "product_name", "staff", "surgery_type", "master_problems", "comp", "source_file")


def clinic_complication_share(surgeries: DataFrame, types=("Comp", "No Comp"),
                              categories=("Spay", "Neuter", "Dental")) -> DataFrame:
    """Percent of clinic surgeries with and without a complication per species group, surgery
    type and month, on the full grid of observed groups, types and months; empty cells are 0."""
    d = (surgeries.filter(F.col("surgery_type").isin(*categories))
         .select(F.when(F.col("species").isin(*vocab.CLINIC_CAT_DOG_SPECIES), "cat_dog").otherwise("special").alias("species_group"),
                 F.col("surgery_type").alias("category"),
                 F.trunc(F.to_date("invoice_at"), "month").alias("surgery_month"),
                 F.when(F.col("comp") == "No Comp", "No Comp").otherwise("Comp").alias("type")))
    return shares_on_grid(d, ["species_group", "category", "surgery_month"], "type", types, 1)


def clinic_report(invoices: DataFrame, patients: DataFrame, year: int, month: int):
    """All clinic surgeries (denominator), those with a problem on file (numerator) and the
    complication share over the 12 months before the report month."""
    from .periods import month_add
    from .report import Report

    m = dt.date(year, month, 1)
    lo, hi = (dt.datetime.combine(d, dt.time()) for d in (month_add(m, -12), m))
    trailing = (F.col("invoice_at") >= F.lit(lo)) & (F.col("invoice_at") < F.lit(hi))
    return Report("clinic_complication_report", year, month, {
        "surgeries": lambda done: clinic_surgeries(invoices, patients),
        "with_problems": lambda done: done["surgeries"].filter(F.col("master_problems") != vocab.CLINIC_NO_PROBLEM),
        "result": lambda done: clinic_complication_share(done["surgeries"].filter(trailing))})


def parsed_invoices(t: Tables) -> DataFrame:
    return ingest_invoices(t.clinic_invoice)[0]


# Variant spellings per surgery type, matched case-insensitively on word stems.
VARIANT_PATTERNS = [
    ("Spay", r"\bspa[yie]|ovario|hysterect|\bohe\b|\bovh\b"),
    ("Neuter", r"neut|castrat|orchi"),
    ("Dental", r"cohat|dental|extraction|prophy|scale and polish"),
]
# Lines that mention a surgery but bill something else.
NOT_A_SURGERY = r"add-on|addon|pain pack|bloodwork|pre-anest|e-collar|recheck|suture removal"


def invoice_surgery_matcher(invoices: DataFrame) -> DataFrame:
    """Classify distinct product names into Spay, Neuter, Dental or Other.

    The report's case-sensitive rules miss variants such as lower-case or abbreviated names and
    mislabel add-on lines. Here names are matched case-insensitively on word stems of each type
    (spay/ovariohysterectomy/OHE, neuter/castration/orchiectomy, COHAT/dental/extraction), and
    lines that bill an add-on, bloodwork or supplies are Other. ``method`` tells whether the
    result agrees with the strict rule ('rule') or corrects it ('variant'). Works on distinct
    names with their line counts, so the work follows the product catalogue, not invoice lines."""
    names = (invoices.filter(F.col("product_name").isNotNull())
             .groupBy("product_name").agg(F.count(F.lit(1)).alias("lines")))
    low = F.lower(F.col("product_name"))
    variant = F.lit("Other")
    for label, pattern in reversed(VARIANT_PATTERNS):
        variant = F.when(low.rlike(pattern), F.lit(label)).otherwise(variant)
    variant = F.when(low.rlike(NOT_A_SURGERY), F.lit("Other")).otherwise(variant)
    names = names.withColumn("rule_type", _surgery_type()).withColumn("matched_type", variant)
    return names.select("product_name", "lines", "rule_type", "matched_type",
                        F.when(F.col("rule_type") == F.col("matched_type"), F.lit("rule"))
                        .otherwise(F.lit("variant")).alias("method"))
