"""Kitten mortality by age band: deaths, survivors at weekly probes, the monthly cohort and
the mortality rate, for all months in one plan.

For report month m, M is its first day and E its last day (a date). Kittens are cats with
a birth date; ages are Sundays crossed since birth. A visit can only matter to the months
whose window [E - 5 months, E] holds its intake, so visits are exploded to those few
months instead of re-scanning history per month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import vocab
from ..functions.columns import age_band, as_ntz, canonical_intake, round_half_even, week_diff
from ..operators.temporal import month_seq, month_spine
from ..session import reuse
from ..sources.tables import Tables, animals

EUTH_SINCE = dt.datetime(2017, 1, 1)
LOOKBACK_MONTHS = 5


def _kittens(t: Tables) -> DataFrame:
    return animals(t).filter((F.col("species") == "Cat") & F.col("date_of_birth").isNotNull()) \
        .select("animal_id", "name", "date_of_birth")


def _kitten_visits(t: Tables) -> DataFrame:
    v = t.visit.filter(canonical_intake("intake_type").isNotNull())
    return v.join(_kittens(t), "animal_id")


def _window_months(intake_at: str) -> F.Column:
    """Month starts m whose window [E_m - 5 months, E_m] (E_m = last day of m, 00:00) can hold
    ``intake_at``: from the intake's month (or the next one when the intake falls after 00:00 on
    a last day) up to 6 months later; callers apply the exact bounds."""
    m0 = F.trunc(F.to_date(intake_at), "month")
    return month_seq(m0, F.add_months(m0, LOOKBACK_MONTHS + 1))


def _window_holds(intake_at: str, month: str) -> F.Column:
    e = F.last_day(F.col(month))
    lo = as_ntz(F.add_months(e, -LOOKBACK_MONTHS))
    return (F.col(intake_at) >= lo) & (F.col(intake_at) <= as_ntz(e))


def kitten_deaths(t: Tables) -> DataFrame:
    """Kittens that died or were euthanised at 20 weeks of age or less, by month of death.

    (a) Visits with intake in [E - 5 months, E] ending Died or PreEuthanasia (shown as
    'Euthanised'), dated by the outcome. (b) For animals without an (a) visit for that month,
    each euthanasia record paired with each qualifying visit since 2017, dated by the record.
    """
    kv = _kitten_visits(t)
    died = kv.filter(F.col("outcome_type").isin("Died", "PreEuthanasia") & F.col("outcome_at").isNotNull())
    a = (died.withColumn("report_month", F.trunc(F.to_date("outcome_at"), "month"))
         .filter(_window_holds("intake_at", "report_month"))
         .select("report_month", "animal_id", "name", "intake_type", "date_of_birth", "intake_at",
                 F.when(F.col("outcome_type") == "PreEuthanasia", "Euthanised").otherwise("Died").alias("outcome"),
                 F.col("outcome_at").alias("died_at")))
    # Months for which an animal has an (a) visit, whatever its outcome date.
    a_months = (kv.filter(F.col("outcome_type").isin("Died", "PreEuthanasia"))
                .withColumn("report_month", F.explode(_window_months("intake_at")))
                .filter(_window_holds("intake_at", "report_month"))
                .select("report_month", "animal_id").distinct())
    # The age test goes before the pairing, so only records of kittens meet visits.
    euth = (t.euthanasia.select("animal_id", F.col("created_at").alias("died_at"))
            .join(_kittens(t).select("animal_id", F.col("date_of_birth").alias("__born")), "animal_id")
            .filter(week_diff("__born", "died_at") <= 20).select("animal_id", "died_at").distinct())
    since = kv.filter(F.col("intake_at") >= F.lit(EUTH_SINCE))
    b = (euth.join(since, "animal_id")
         .withColumn("report_month", F.trunc(F.to_date("died_at"), "month"))
         .join(a_months, ["report_month", "animal_id"], "left_anti")
         .select("report_month", "animal_id", "name", "intake_type", "date_of_birth", "intake_at",
                 F.lit("Euthanised").alias("outcome"), "died_at"))
    rows = a.unionByName(b)
    weeks = week_diff("date_of_birth", "died_at")
    return (rows.filter(weeks <= 20).withColumn("age_band", age_band(weeks)).distinct())


def kittens_alive(t: Tables, deaths: DataFrame | None = None) -> DataFrame:
    """Kittens alive at the weekly probes E + 0, 7, 14, 21 and 27 days after each month end,
    one row per band reached. Visits must have begun in [E - 5 months, E] at 0-20 weeks of age
    and ended (outcome_at >= E); open visits give no rows. A probe is dropped once the animal
    has a recorded kitten death before it."""
    deaths = kitten_deaths(t) if deaths is None else deaths
    kv = _kitten_visits(t).filter(F.col("outcome_at").isNotNull())
    kv = kv.filter(week_diff("date_of_birth", "intake_at").between(0, 20))
    kv = (kv.withColumn("report_month", F.explode(_window_months("intake_at")))
          .filter(_window_holds("intake_at", "report_month"))
          .withColumn("reference_date", F.last_day("report_month"))
          .filter(F.col("outcome_at") >= as_ntz("reference_date")))
    probes = F.array(*[F.lit(d) for d in vocab.KITTEN_PROBE_DAYS])
    kv = kv.withColumn("__off", F.explode(probes)).withColumn("__p", F.date_add(F.col("reference_date"), F.col("__off")))
    age = week_diff("date_of_birth", "__p")
    kv = kv.filter(age.between(0, 20) & (F.to_date("intake_at") <= F.col("__p"))
                   & (week_diff("__p", "outcome_at") >= 0))
    first_death = deaths.groupBy("animal_id").agg(F.min(F.to_date("died_at")).alias("__d"))
    kv = kv.join(first_death, "animal_id", "left").filter(F.col("__d").isNull() | (F.col("__d") >= F.col("__p")))
    return (kv.select("report_month", "animal_id", "name", "intake_type", "date_of_birth", "intake_at",
                      "reference_date", F.lit("Alive").alias("outcome"), age_band(age).alias("age_band"))
            .distinct())


def kitten_cohort(t: Tables, window: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Deaths and survivors per month, one row per animal and age band (a death beats Alive, then
    the latest reference date and intake), plus 12 zero-weight placeholders (4 bands by Alive,
    Died, Euthanised) for every month between the first and last month with data."""
    deaths = kitten_deaths(t)
    alive = kittens_alive(t, deaths)
    rows = (deaths.select("report_month", "animal_id", "age_band", "outcome", "intake_at",
                          F.to_date("died_at").alias("reference_date"))
            .unionByName(alive.select("report_month", "animal_id", "age_band", "outcome", "intake_at",
                                      "reference_date")))
    rows = reuse(rows)
    w = Window.partitionBy("report_month", "animal_id", "age_band").orderBy(
        F.when(F.col("outcome") == "Alive", 1).otherwise(0), F.col("reference_date").desc(),
        F.col("intake_at").desc(), F.col("outcome"))
    kept = (rows.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1")
            .select("report_month", "animal_id", "age_band", "outcome", "intake_at", F.lit(1).alias("weight")))
    bounds = rows.agg(F.min("report_month").alias("__lo"), F.max("report_month").alias("__hi")) \
        .filter(F.col("__lo").isNotNull())
    combos = F.array(*[F.struct(F.lit(b).alias("band"), F.lit(o).alias("outcome"))
                       for b, _, _ in vocab.KITTEN_BANDS for o in vocab.KITTEN_OUTCOMES])
    ph = (month_spine(bounds, "__lo", "__hi").withColumn("__c", F.explode(combos))
          .select("report_month", F.lit(None).cast("long").alias("animal_id"), F.col("__c.band").alias("age_band"),
                  F.col("__c.outcome").alias("outcome"), F.lit(None).cast("timestamp_ntz").alias("intake_at"),
                  F.lit(0).alias("weight")))
    cohort = kept.unionByName(ph)
    # The range of months comes from all data, so a window's months without kittens keep their placeholders.
    return cohort if window is None else cohort.filter(F.col("report_month").between(F.lit(window[0]), F.lit(window[1])))


def kitten_mortality_rate(cohort: DataFrame) -> DataFrame:
    """Monthly mortality percentage for 0-2 weeks and a merged 3-12 weeks group (13-20 weeks is
    left out): 100 * deceased / (deceased + alive), 0 when both are 0."""
    grp = (F.when(F.col("age_band") == "0-2 wks", F.lit("0-2 wks"))
           .when(F.col("age_band").isin("3-6 wks", "7-12 wks"), F.lit("3-12 wks")))
    c = cohort.withColumn("age_group", grp).filter(F.col("age_group").isNotNull())
    g = c.groupBy("report_month", "age_group").agg(
        F.sum(F.when(F.col("outcome").isin("Died", "Euthanised"), F.col("weight")).otherwise(0)).cast("long").alias("deceased"),
        F.sum(F.when(F.col("outcome") == "Alive", F.col("weight")).otherwise(0)).cast("long").alias("alive"))
    total = F.col("deceased") + F.col("alive")
    pct = F.when(total == 0, F.lit(0.0)).otherwise(round_half_even(F.lit(100.0) * F.col("deceased") / total, 2))
    return g.select("report_month", "age_group", "deceased", "alive", pct.alias("deceased_pct"))


def kitten_report(t: Tables, year: int, month: int, full_trailing: bool = False):
    """Year-to-date cohort (denominator) and its Died/Euthanised rows (numerator), and the
    mortality rate over the trailing window."""
    from .periods import trailing, year_to_date
    from .report import Report

    ytd, win = year_to_date(year, month), trailing(year, month, full_trailing)

    def rate(done):
        if win is None:
            return kitten_mortality_rate(done["cohort"]).limit(0)
        cohort = kitten_cohort(t, win) if full_trailing else done["cohort"]
        return kitten_mortality_rate(cohort).filter(F.col("report_month").between(F.lit(win[0]), F.lit(win[1])))

    return Report("kitten_mortality_report", year, month, {
        "cohort": lambda done: kitten_cohort(t, ytd),
        "deaths": lambda done: done["cohort"].filter(F.col("outcome").isin("Died", "Euthanised")), "result": rate})
