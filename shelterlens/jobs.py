"""Job catalog: every query the library offers, as a function of (spark, data folder).

Each job loads the source tables of one extract folder (``{base}/{table}.parquet``) and
returns a lazy DataFrame; nothing runs until the caller acts on it. Monthly reports take
their report month from ``as_of`` (the month before it); when not given, ``as_of`` is the
day of the extract's latest event, so a job run right after an extract reports the last
complete month.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import (care, clinic, clinical, disease, flow, history, kitten, models, network, operations, records,
                    release, stay, surgery, surveillance, waits)
from .session import scratch_path
from .sources.exports import ingest_invoices
from .sources.sinks import write_table
from .streaming import streams
from .sources.tables import Tables, load_tables


def _t(spark: SparkSession, base: str) -> Tables:
    return load_tables(spark, base)


# When each table's rows were recorded; the latest of these tells when the extract was taken.
EVENT_TIMES = {"visit": ["intake_at", "outcome_at"], "intake_status": ["status_at"], "status_history": ["updated_at"],
               "location_history": ["updated_at"], "exam_condition": ["created_at"], "exam_treatment": ["created_at"],
               "euthanasia": ["created_at"]}


def extract_as_of(t: Tables) -> dt.date:
    """The day of the latest event in the extract, over all tables."""
    latest = [t.table(name).agg(F.greatest(*[F.max(c) for c in columns], F.max(columns[0])).alias("at"))
              for name, columns in EVENT_TIMES.items()]
    last = reduce(DataFrame.unionByName, latest).agg(F.max("at")).first()[0]
    if last is None:
        raise ValueError("the extract holds no events; pass the run date")
    return last.date()


def _published(report) -> DataFrame:
    """Write a report's tables and archive them by month, in a folder of this run; return the written result."""
    return report.write(scratch_path(SparkSession.active(), report.name))["result"]


def previous_month(as_of: dt.date) -> tuple[int, int]:
    """(year, month) of the month before ``as_of``; January reports December of the year before."""
    return (as_of.year - 1, 12) if as_of.month == 1 else (as_of.year, as_of.month - 1)


# Minimum slice and point-in-time building blocks.

def delayed_euthanasia_report(spark: SparkSession, base: str) -> DataFrame:
    """Cats and dogs euthanised each month 4 to 21 days after a qualifying intake, closest intake kept;
    written to one partition per month."""
    return operations.archive_euthanasia_months(_t(spark, base), scratch_path(spark, "euthanasia-months"))


def status_as_of_month(spark: SparkSession, base: str) -> DataFrame:
    """Each animal's status rows at its latest instant in the year before every month start."""
    return history.status_as_of_month(_t(spark, base))


def last_intake_before_month(spark: SparkSession, base: str) -> DataFrame:
    """Each animal's latest intake strictly before every month start."""
    return history.last_intake_before_month(_t(spark, base))


def treatment_prior_intake(spark: SparkSession, base: str) -> DataFrame:
    """Each treatment with the animal's latest qualifying intake strictly before it."""
    return history.treatment_prior_intake(_t(spark, base))


def location_dwell_days(spark: SparkSession, base: str) -> DataFrame:
    """Days each location row lasted until the animal's next location row."""
    return history.location_dwell_days(_t(spark, base))


def same_day_intake_collapse(spark: SparkSession, base: str) -> DataFrame:
    """Repeat intakes of an animal on one day collapsed to the first, with the number dropped."""
    return history.same_day_intake_collapse(_t(spark, base))


def custody_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Overlapping or back-to-back visits of an animal merged into custody episodes."""
    return history.custody_episodes(_t(spark, base))


def animal_timeline(spark: SparkSession, base: str) -> DataFrame:
    """One numbered timeline per animal of intakes, outcomes, diagnoses, treatments, moves and records."""
    return history.animal_timeline(_t(spark, base))


def stay_day_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Total, foster and shelter days of every closed stay."""
    return history.stay_day_breakdown(_t(spark, base))


def intake_age_bands(spark: SparkSession, base: str) -> DataFrame:
    """Age in weeks at every intake with life stage and kitten age band."""
    return flow.intake_age_bands(_t(spark, base))


def month_spine_fill(spark: SparkSession, base: str) -> DataFrame:
    """Intakes per month and species, every month present and zero filled."""
    return flow.month_spine_fill(_t(spark, base))


def intake_outcome_flow(spark: SparkSession, base: str) -> DataFrame:
    """Monthly intakes and outcomes by species and type for flow dashboards."""
    return flow.intake_outcome_flow(_t(spark, base))


def return_after_adoption(spark: SparkSession, base: str) -> DataFrame:
    """Adoptions with the animal's earliest return within 180 days."""
    return flow.return_after_adoption(_t(spark, base))


def stay_survival_curve(spark: SparkSession, base: str) -> DataFrame:
    """Product-limit probability that a stay lasts beyond each day, open stays censored."""
    return flow.stay_survival_curve(_t(spark, base))


def stay_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles of closed stay length by species, intake type and year."""
    return flow.stay_length_quantiles(_t(spark, base))


def monthly_condition_counts(spark: SparkSession, base: str) -> DataFrame:
    """Diagnoses per month in the four disease groups and 'other', zero filled."""
    return clinical.monthly_condition_counts(_t(spark, base))


def disease_free_months(spark: SparkSession, base: str) -> DataFrame:
    """Unbroken runs of months in which a species had no new case of an infectious disease."""
    return clinical.disease_free_months(_t(spark, base))


def diagnosis_intake_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Diagnoses paired with intakes of the same animal 4 to 365 days earlier."""
    return clinical.diagnosis_intake_pairs(_t(spark, base))


def procedure_classification(spark: SparkSession, base: str) -> DataFrame:
    """Every treatment labelled Spay, Neuter, Dental or Other with species group and imputed sex."""
    return clinical.procedure_classification(_t(spark, base))


def multiple_procedure_exams(spark: SparkSession, base: str) -> DataFrame:
    """Surgeries sharing an animal, exam and day with other surgeries, with the count."""
    return clinical.multiple_procedure_exams(_t(spark, base))


def surgery_complication_match(spark: SparkSession, base: str) -> DataFrame:
    """Full outer match of surgeries and complications of the same animal."""
    return clinical.surgery_complication_match(_t(spark, base))


def surgeon_complication_rates(spark: SparkSession, base: str) -> DataFrame:
    """Surgeries per surgeon and year and the share followed by a complication within 14 days."""
    return clinical.surgeon_complication_rates(_t(spark, base))


def distinct_animals_by_stage_approx(spark: SparkSession, base: str) -> DataFrame:
    """Distinct animals per month and stage (exact for small groups, HyperLogLog otherwise)."""
    return clinical.distinct_animals_by_stage_approx(_t(spark, base))


# Infectious disease incidence.

def uri_cases(spark: SparkSession, base: str) -> DataFrame:
    """Monthly shelter-acquired upper respiratory infection cases."""
    return disease.disease_cases(_t(spark, base), "uri")


def opening_census(spark: SparkSession, base: str) -> DataFrame:
    """Cats and dogs in care at every month start."""
    return disease.opening_census(_t(spark, base))


def completed_intakes(spark: SparkSession, base: str) -> DataFrame:
    """Completed qualifying cat and dog intakes per month, latest per animal."""
    return disease.completed_intakes(_t(spark, base), "exclusive")


def uri_early_onset(spark: SparkSession, base: str) -> DataFrame:
    """Animals with URI within 3 days of intake, left out of the population at risk."""
    return disease.early_onset(_t(spark, base), "uri")


def uri_population_at_risk(spark: SparkSession, base: str) -> DataFrame:
    """Monthly URI population at risk: census plus completed intakes without early onset."""
    return disease.population_at_risk(_t(spark, base), "uri")


def uri_chart(spark: SparkSession, base: str) -> DataFrame:
    """URI chart rows (Infected, Healthy and zero placeholders) for every month."""
    return disease.disease_chart(_t(spark, base), "uri")


def uri_infection_rate(spark: SparkSession, base: str) -> DataFrame:
    """Monthly URI infection percentage by species and life stage."""
    return disease.disease_infection_rate(_t(spark, base), "uri")


def _report_month(t: Tables, as_of: dt.date | None) -> tuple[int, int]:
    return previous_month(as_of or extract_as_of(t))


def disease_report(spark: SparkSession, base: str, disease_name: str, as_of: dt.date | None = None,
                   full_trailing: bool = False):
    t = _t(spark, base)
    y, m = _report_month(t, as_of)
    return disease.disease_report(t, disease_name, y, m, full_trailing)


def uri_report(spark: SparkSession, base: str) -> DataFrame:
    """The URI report for the last complete month: the rate table of its year to date."""
    return _published(disease_report(spark, base, "uri"))


def diarrhea_report(spark: SparkSession, base: str) -> DataFrame:
    """The diarrhea report for the last complete month: the rate table of its year to date."""
    return _published(disease_report(spark, base, "diarrhea"))


def parvo_report(spark: SparkSession, base: str) -> DataFrame:
    """The parvovirus report for the last complete month: its year-to-date chart."""
    return _published(disease_report(spark, base, "parvo"))


def ringworm_report(spark: SparkSession, base: str) -> DataFrame:
    """The ringworm report for the last complete month: its year-to-date chart with placeholders."""
    return _published(disease_report(spark, base, "ringworm"))


# Kitten mortality.

def kitten_deaths(spark: SparkSession, base: str) -> DataFrame:
    """Kittens that died or were euthanised at 20 weeks or less, by month and age band."""
    return kitten.kitten_deaths(_t(spark, base))


def kittens_alive(spark: SparkSession, base: str) -> DataFrame:
    """Kittens alive at weekly probes after each month end, one row per band reached."""
    return kitten.kittens_alive(_t(spark, base))


def kitten_cohort(spark: SparkSession, base: str) -> DataFrame:
    """Monthly kitten cohort per animal and age band, deaths first, with placeholders."""
    return kitten.kitten_cohort(_t(spark, base))


def kitten_mortality_rate(spark: SparkSession, base: str) -> DataFrame:
    """Monthly kitten mortality percentage for 0-2 and 3-12 weeks."""
    return kitten.kitten_mortality_rate(kitten.kitten_cohort(_t(spark, base)))


def kitten_mortality_report(spark: SparkSession, base: str) -> DataFrame:
    """The kitten mortality report for the last complete month: its trailing rate table."""
    t = _t(spark, base)
    y, m = _report_month(t, None)
    return _published(kitten.kitten_report(t, y, m))


# Length of stay.

def foster_days(spark: SparkSession, base: str) -> DataFrame:
    """Foster days of every stay."""
    return stay.foster_days(_t(spark, base))


def los_outcomed(spark: SparkSession, base: str) -> DataFrame:
    """Length of stay of cats and dogs whose stay ended in each month."""
    return stay.los_outcomed(_t(spark, base))


def los_in_care(spark: SparkSession, base: str) -> DataFrame:
    """Length of stay so far of cats and dogs in care at each month end."""
    return stay.los_in_care(_t(spark, base))


def length_of_stay_report(spark: SparkSession, base: str) -> DataFrame:
    """The length-of-stay report for the last complete month: year-to-date ended and in-care stays."""
    t = _t(spark, base)
    y, m = _report_month(t, None)
    return _published(stay.los_report(t, y, m))


# Surgical and dental complications.

def surgeries_in_month(spark: SparkSession, base: str) -> DataFrame:
    """Listed surgeries per month with category, species group, sex, site and staff."""
    return surgery.surgeries_in_month(_t(spark, base))


def surgery_complications(spark: SparkSession, base: str) -> DataFrame:
    """Surgical complications of each month attributed to one surgery per animal and complication."""
    return surgery.surgery_complications(_t(spark, base))


def complication_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """One Comp or NoComp row per animal, month and surgery category."""
    t = _t(spark, base)
    return surgery.complication_dashboard(surgery.surgery_complications(t), surgery.surgeries_in_month(t))


def complication_share(spark: SparkSession, base: str) -> DataFrame:
    """Percent of spays and neuters with and without complications on a full grid."""
    t = _t(spark, base)
    return surgery.complication_share(
        surgery.complication_dashboard(surgery.surgery_complications(t), surgery.surgeries_in_month(t)))


def surgical_complication_report(spark: SparkSession, base: str) -> DataFrame:
    """The surgical complication report for the last complete month: its trailing share."""
    t = _t(spark, base)
    y, m = _report_month(t, None)
    return _published(surgery.surgical_report(t, y, m))


def dental_surgeries(spark: SparkSession, base: str) -> DataFrame:
    """Dental procedures per month, several on one day collapsed into one Dental row."""
    return surgery.dental_surgeries(_t(spark, base))


def dental_complications(spark: SparkSession, base: str) -> DataFrame:
    """Dental complications per month with close repeat rows suppressed."""
    return surgery.dental_complications(_t(spark, base))


def dental_complication_report(spark: SparkSession, base: str) -> DataFrame:
    """The dental complication report for the last complete month: its year-to-date dashboard."""
    t = _t(spark, base)
    y, m = _report_month(t, None)
    return _published(surgery.dental_report(t, y, m))


# Surgery waiting time.

def surgery_waits(spark: SparkSession, base: str) -> DataFrame:
    """Days each cat, dog or rabbit waited from intake to a spay, neuter or dental surgery."""
    return waits.surgery_waits(_t(spark, base)).drop("stage", "stage_at")


def wait_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Surgery waits with bucket flags and goals plus placeholders per month and category."""
    return waits.wait_buckets(waits.surgery_waits(_t(spark, base)))


def surgery_wait_time_report(spark: SparkSession, base: str) -> DataFrame:
    """The waiting-time report for the last complete month: its year-to-date buckets."""
    t = _t(spark, base)
    y, m = _report_month(t, None)
    return _published(waits.wait_time_report(t, y, m))


def wait_time_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Every monthly year-to-date waiting-time snapshot since 2019, computed in one plan and written to one partition
    per snapshot."""
    return waits.archive_backfill(_t(spark, base), scratch_path(spark, "wait-snapshots"))


def wait_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile wait per category and year."""
    return waits.wait_time_quantiles(waits.surgery_waits(_t(spark, base)))


# Public clinic.

def clinic_export_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Clinic invoice lines with parsed dates; lines with an unreadable one are written to a quarantine table."""
    lines, unreadable = ingest_invoices(_t(spark, base).clinic_invoice)
    write_table(unreadable, scratch_path(spark, "unreadable-invoices"))
    return lines


def clinic_surgeries(spark: SparkSession, base: str) -> DataFrame:
    """Clinic spay, neuter and dental lines, one per patient and type, with problem class."""
    t = _t(spark, base)
    return clinic.clinic_surgeries(clinic.parsed_invoices(t), t.clinic_patient)


def clinic_complication_share(spark: SparkSession, base: str) -> DataFrame:
    """Percent of clinic surgeries with and without complications on a full grid."""
    t = _t(spark, base)
    return clinic.clinic_complication_share(clinic.clinic_surgeries(clinic.parsed_invoices(t), t.clinic_patient))


def clinic_complication_report(spark: SparkSession, base: str) -> DataFrame:
    """The clinic report for the last complete month: its trailing 12-month share."""
    t = _t(spark, base)
    inv = clinic.parsed_invoices(t)
    last = inv.agg(F.max("invoice_at")).first()[0]
    if last is None:
        raise ValueError("no invoice line has a readable date")
    y, m = previous_month(last.date())
    return _published(clinic.clinic_report(inv, t.clinic_patient, y, m))


# Operations.

def shelter_source_load(spark: SparkSession, base: str) -> DataFrame:
    """Per shelter table: rows read, kept, set aside (written to a quarantine table with the reason) and exact repeats."""
    return operations.shelter_source_load(_t(spark, base), scratch_path(spark, "quarantine"))


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    """Longest text value, export width and NULL count per column of three tables."""
    t = _t(spark, base)
    return (operations.column_profile(t.clinic_invoice, "clinic_invoice")
            .unionByName(operations.column_profile(t.animal, "animal"))
            .unionByName(operations.column_profile(t.exam_treatment, "exam_treatment")))


def monthly_report_run(spark: SparkSession, base: str) -> DataFrame:
    """All ten shelter reports for the last complete month, with each table's row count."""
    t = _t(spark, base)
    return operations.monthly_report_run(t, extract_as_of(t), scratch_path(spark, "monthly-run"))


# Streams over the extract's files (each table file is consumed as the stream's input).

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/checkpoint", f"{base}/target"


def census_stream(spark: SparkSession, base: str) -> DataFrame:
    """Active animals per stage, kept up to date from the status change stream."""
    t = _t(spark, base)
    ckpt, target = _stream_dirs(spark, "census-stream")
    return streams.census_stream(spark, base, t.code_list, ckpt, target, pattern="status_history.parquet")


def incidence_stream(spark: SparkSession, base: str) -> DataFrame:
    """Distinct animals per month and disease, updated as diagnoses stream in."""
    t = _t(spark, base)
    ckpt, target = _stream_dirs(spark, "incidence-stream")
    return streams.incidence_stream(spark, base, t.code_list, ckpt, target, pattern="exam_condition.parquet")


def current_location_merge(spark: SparkSession, base: str) -> DataFrame:
    """Each animal's current location, merged from location change batches."""
    t = _t(spark, base)
    ckpt, target = _stream_dirs(spark, "location-merge")
    return streams.current_location_merge(spark, base, t.code_list, ckpt, target,
                                          pattern="location_history.parquet")


# Connected structures.

def staff_team_components(spark: SparkSession, base: str) -> DataFrame:
    """Groups of staff connected by operating together."""
    return network.staff_team_components(_t(spark, base))


def outbreak_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Clusters of animals with the same disease at the same place within two weeks."""
    return network.outbreak_clusters(_t(spark, base))


def daily_occupancy(spark: SparkSession, base: str) -> DataFrame:
    """Animals in care at each day's end by location."""
    return flow.daily_occupancy(_t(spark, base))


# Care, surveillance and the statistics return.

def live_release_report(spark: SparkSession, base: str) -> DataFrame:
    """The monthly statistics return: animals at the start, taken in, released alive, otherwise gone and at the end."""
    return flow.live_release_report(_t(spark, base))


def intake_vaccination_report(spark: SparkSession, base: str) -> DataFrame:
    """Monthly share of cats and dogs that got their core vaccine on time at intake, late or not at all."""
    return care.intake_vaccination_report(_t(spark, base))


def stage_bottlenecks(spark: SparkSession, base: str) -> DataFrame:
    """How long animals stay in each care stage and what follows it."""
    return care.stage_bottlenecks(_t(spark, base))


def ward_infection_rate(spark: SparkSession, base: str) -> DataFrame:
    """New infections per 1,000 animal-days by month, location and disease."""
    return surveillance.ward_infection_rate(_t(spark, base))


def exposure_tracing(spark: SparkSession, base: str) -> DataFrame:
    """Animals that shared a location with an infectious one, and whether they fell ill within two weeks."""
    return surveillance.exposure_tracing(_t(spark, base))


def outbreak_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Weeks with clearly more cases of a disease than in the eight weeks before."""
    return surveillance.outbreak_alerts(_t(spark, base))


def late_case_revisions(spark: SparkSession, base: str) -> DataFrame:
    """How much each month's case counts grew after the month ended, and when they were final."""
    return surveillance.late_case_revisions(_t(spark, base))


def surgery_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Animals still waiting for surgery at each month end, and since when."""
    return care.surgery_backlog(_t(spark, base))


def duplicate_animal_records(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of animal records that are probably one animal registered twice."""
    return records.duplicate_animal_records(_t(spark, base))


def vaccine_protection_study(spark: SparkSession, base: str) -> DataFrame:
    """Whether animals vaccinated at intake catch parvovirus less often than others of the same month."""
    return care.vaccine_protection_study(_t(spark, base))


def research_release(spark: SparkSession, base: str) -> DataFrame:
    """Finished stays for outside researchers, without names, ids, exact dates or small groups."""
    return release.research_release(_t(spark, base)).stays


# Predictions.

def stay_length_model(spark: SparkSession, base: str) -> DataFrame:
    """Predicted length of stay for every 2025 intake."""
    return models.stay_length_model(_t(spark, base))


def adoption_outcome_model(spark: SparkSession, base: str) -> DataFrame:
    """Probability at intake that a 2025 stay ends in adoption."""
    return models.adoption_outcome_model(_t(spark, base))


def complication_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """Risk that a 2025 surgery is followed by a complication within 14 days."""
    return models.complication_risk_model(_t(spark, base))


def incidence_forecast(spark: SparkSession, base: str) -> DataFrame:
    """One-month-ahead case counts per disease by exponential smoothing."""
    return models.incidence_forecast(_t(spark, base))


def invoice_surgery_matcher(spark: SparkSession, base: str) -> DataFrame:
    """Clinic product names classified into surgery types, catching variants the rules miss."""
    return clinic.invoice_surgery_matcher(_t(spark, base).clinic_invoice)
