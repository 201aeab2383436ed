"""Hand-computed cases on small tables built here, including odd rows (NULLs, repeats, ties).

All animals, names and dates below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelterlens.functions.columns import report_month, round_half_even, week_diff
from shelterlens.sources.tables import SCHEMAS, Tables

D = dt.datetime
CODES = [
    ("species", 1, "Cat", None), ("species", 2, "Dog", None), ("species", 3, "Rabbit", None),
    ("condition", 111, "Kennel cough", None), ("condition", 112, "URI, feline", None),
    ("condition", 141, "Incision complications", None), ("condition", 142, "Surgical complication", None),
    ("location", 1, "Shelter", None), ("location", 2, "Fosters", None), ("location", 3, "Off Site Clinic", None),
    ("operation_status", 3, "Completed", None), ("stage", 4, "Evaluate", None), ("stage", 15, "Post -Op", None),
    ("stage", 13, "Medical Treatment", None), ("stage", 1, "Released", None),
    ("treatment", 201, "Ovariohysterectomy", None), ("treatment", 225, "Biopsy", None),
    ("staff", 5001, "Ann", "Vet"), ("staff", 5002, None, "Helper"),
]


def make_tables(spark, **rows) -> Tables:
    """Tables whose frames are built from the given rows (all others empty)."""
    t = Tables(spark, "unused")
    for name, schema in SCHEMAS.items():
        data = rows.get(name, CODES if name == "code_list" else [])
        t._cache[name] = spark.createDataFrame(data, schema)
    return t


def animal(aid, species=1, dob=D(2023, 6, 1), sex="F", name="Made Up"):
    return (aid, name, species, sex, dob)


def visit(vid, aid, tin, tout=None, itype="Stray", outcome=None):
    return (vid, aid, itype, "Found", 1, tin, tout, outcome)


def test_week_and_month_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.date(2023, 10, 14), D(2024, 3, 1)), (dt.date(2023, 10, 15), D(2024, 3, 1)),
         (dt.date(2024, 3, 2), D(2024, 3, 3, 0, 1))], "dob date, at timestamp_ntz")
    weeks = [r[0] for r in df.select(week_diff("dob", "at")).collect()]
    assert weeks == [20, 19, 1]
    ts = spark.createDataFrame([(D(2024, 3, 31, 0, 0),), (D(2024, 3, 31, 9, 0),), (D(2024, 3, 30, 23, 0),)],
                               "ts timestamp_ntz")
    inc = [r[0] for r in ts.select(report_month("ts", "inclusive")).collect()]
    full = [r[0] for r in ts.select(report_month("ts", "full_day")).collect()]
    excl = [r[0] for r in ts.select(report_month("ts", "exclusive")).collect()]
    m = dt.date(2024, 3, 1)
    assert inc == [m, None, m] and full == [m, m, m] and excl == [None, None, m]


def test_rounding_is_half_even(spark):
    df = spark.createDataFrame([(1, 32), (1, 8)], "a int, b int")
    got = [r[0] for r in df.select(round_half_even(F.lit(100.0) * F.col("a") / F.col("b"), 2)).collect()]
    assert got == [3.12, 12.5]


def test_kitten_alive_probes_and_death(spark):
    from shelterlens.plans.kitten import kitten_deaths, kittens_alive

    born = D(2024, 2, 18)
    t = make_tables(
        spark, animal=[animal(1, dob=born), animal(2, dob=born), animal(3, dob=born)],
        visit=[visit(10, 1, D(2024, 3, 1, 10), D(2024, 5, 15), outcome="Adoption"),
               visit(20, 2, D(2024, 3, 1, 10)),
               visit(30, 3, D(2024, 3, 1, 10), D(2024, 3, 20), outcome="Died")])
    alive = kittens_alive(t).filter(F.col("report_month") == dt.date(2024, 3, 1))
    assert sorted((r.animal_id, r.age_band) for r in alive.collect()) == [(1, "3-6 wks"), (1, "7-12 wks")]
    deaths = kitten_deaths(t).collect()
    assert [(r.animal_id, r.outcome, r.age_band) for r in deaths] == [(3, "Died", "3-6 wks")]


def test_stay_foster_days(spark):
    from shelterlens.plans.history import stay_day_breakdown

    t = make_tables(
        spark, animal=[animal(1)],
        visit=[visit(10, 1, D(2024, 3, 2, 9), D(2024, 3, 20, 15), outcome="Adoption")],
        location_history=[(1, 2, D(2024, 3, 5, 12)), (1, 1, D(2024, 3, 15, 8)), (1, 1, D(2024, 3, 15, 8))])
    r = stay_day_breakdown(t).collect()[0]
    assert (r.total_days, r.foster_days, r.shelter_days) == (18, 10, 8)


def test_open_stay_in_care(spark):
    from shelterlens.plans.stay import los_in_care

    t = make_tables(spark, animal=[animal(1)], visit=[visit(10, 1, D(2024, 3, 10, 9))],
                    location_history=[(1, 2, D(2024, 3, 21, 10))])
    r = los_in_care(t).filter(F.col("report_month") == dt.date(2024, 3, 1)).collect()[0]
    assert (r.total_days, r.foster_days, r.shelter_days) == (21, 10, 11)


def test_multiple_surgeries_and_off_site(spark):
    from shelterlens.plans.surgery import surgeries_in_month

    tr = [(1, 100, 1, 201, "Ovariohysterectomy", D(2024, 3, 5, 9), D(2024, 3, 5, 9), 1, 5001, None),
          (2, 100, 1, 225, "Biopsy ", D(2024, 3, 5, 10), D(2024, 3, 5, 10), 1, 5001, 5002),
          (3, 200, 2, 201, "Ovariohysterectomy", D(2024, 3, 6, 9), D(2024, 3, 6, 9), None, None, None),
          (4, 300, 3, 201, "Ovariohysterectomy", D(2024, 3, 6, 9), D(2024, 3, 6, 9), None, None, None)]
    t = make_tables(spark, animal=[animal(1, sex="U"), animal(2), animal(3)], exam_treatment=tr,
                    location_history=[(2, 3, D(2024, 3, 1)), (3, 3, D(2024, 3, 1)), (3, 1, D(2024, 3, 2))])
    rows = {r.exam_treatment_id: r for r in surgeries_in_month(t).collect()}
    assert set(rows) == {1, 2, 4}
    assert rows[1].refined_category == "Multiple" and rows[2].refined_category == "Multiple"
    assert rows[1].num_procedures == 2 and rows[1].sex == "F" and rows[1].surgeon_name == "Ann Vet"
    assert rows[2].assistant_name is None


def test_wait_bucket_edges(spark):
    from shelterlens.plans.waits import wait_buckets

    waits = spark.createDataFrame(
        [(dt.date(2024, 3, 1), i, "Cat", "Spay", d) for i, d in enumerate([9, 10, 20, 21])],
        "report_month date, animal_id long, species string, category string, wait_days int")
    rows = wait_buckets(waits).orderBy(F.col("animal_id").asc_nulls_last()).collect()
    flags = [(r.wait_days, r.lt10, r.d10_20, r.gt20, r.goal_days) for r in rows]
    assert flags == [(9, 1, 0, 0, 8), (10, 0, 1, 0, 8), (20, 0, 1, 0, 8), (21, 0, 0, 1, 8), (None, 0, 0, 0, 8)]


def test_clinic_leaves_out_tnr_patients_and_add_on_lines(spark):
    from shelterlens.plans.clinic import clinic_complication_share, clinic_surgeries

    inv = spark.createDataFrame(
        [(D(2024, 3, 1, 9), "Clinic", "Biz", "1", "CHESTNUT", "Feline", "Feline Spay", "Dr A", None, "f"),
         (D(2024, 3, 1, 9), "Clinic", "Biz", "2", "Chestnut", "Feline", "Spay/Neuter", None, "Dr B", "f"),
         (D(2024, 3, 1, 9), "Clinic", "Biz", "3", "Pip", "Canine", "Canine Spay", None, None, "f"),
         (D(2024, 3, 1, 9), "Clinic", "Biz", "4", "tnr 17", "Feline", "Feline Spay", "Dr A", None, "f"),
         (D(2024, 3, 1, 8), "Clinic", "Biz", "5", "Hop", "Rabbit", "Spay/Neuter Add-on: Pain Pack", "Dr A", None, "f"),
         (D(2024, 3, 1, 9), "Clinic", "Biz", "5", "Hop", "Rabbit", "Rabbit Spay", "Dr A", None, "f")],
        "invoice_at timestamp_ntz, department string, business_name string, animal_code string, "
        "patient_name string, species string, product_name string, staff_member string, case_owner string, "
        "source_file string")
    pats = spark.createDataFrame([("2", "Chestnut", "Feline", None, None, "Surgical complication", "2024-03-01")],
                                 SCHEMAS["clinic_patient"])
    rows = {r.animal_code: r for r in clinic_surgeries(inv, pats).collect()}
    assert set(rows) == {"1", "2", "5"} and rows["5"].product_name == "Rabbit Spay"
    groups = {r.species_group for r in clinic_complication_share(clinic_surgeries(inv, pats)).collect()}
    assert groups == {"cat_dog", "special"}
    assert rows["2"].surgery_type == "Neuter" and rows["2"].comp == "SIC" and rows["2"].staff == "Dr B"


def test_invoice_dates_are_parsed_or_quarantined(spark):
    from shelterlens.sources.exports import ingest_invoices

    lines = spark.createDataFrame(
        [(d, "Clinic", None, "1", "P", "Feline", "x", None, None, "Invoice Lines-2024-03.csv")
         for d in ["2024-03-01 10:15", " 2024-03-02 ", "2024-02-30", "", None, "soon", "2024-03-01 25:00"]],
        SCHEMAS["clinic_invoice"])
    good, bad = ingest_invoices(lines)
    assert sorted(r.invoice_at for r in good.collect()) == [D(2024, 3, 1, 10, 15), D(2024, 3, 2)]
    assert bad.count() == 5 and good.count() + bad.count() == lines.count()


def test_earliest_at_or_after_matches_brute_force(spark):
    import random

    from shelterlens.operators.temporal import earliest_at_or_after

    rnd = random.Random(7)
    base = D(2024, 1, 1)
    # Made-up events and anchors for a few keys, with same-day and same-instant ties.
    events = [(i, rnd.randint(1, 3), base + dt.timedelta(hours=rnd.randint(0, 24 * 90))) for i in range(300)]
    anchors = [(rnd.randint(1, 3), base + dt.timedelta(hours=rnd.randint(0, 24 * 90)), j) for j in range(200)]
    anchors += [(events[0][1], events[0][2], 1000)]
    ev = spark.createDataFrame(events, "__eid long, k long, ts timestamp_ntz")
    an = spark.createDataFrame(anchors, "k long, ats timestamp_ntz, aid long")
    got = {r["__eid"]: (r.ats, r.aid) for r in earliest_at_or_after(ev, an, "k", "ts", "ats", "aid").collect()}
    want = {}
    for eid, k, ts in events:
        cands = sorted((a_ts, aid) for ak, a_ts, aid in anchors if ak == k and a_ts >= ts)
        if cands:
            want[eid] = cands[0]
    assert got == want


def treatment(tid, name, at, aid=1, exam=1):
    return (tid, exam, aid, 0, name, at, at, None, None, None)


def diagnosis(did, condition, at, aid=1):
    return (did, 1, aid, condition, at, at)


def test_complication_has_one_surgery_also_across_months(spark):
    from shelterlens.plans.surgery import surgery_complications

    t = make_tables(
        spark, animal=[animal(a) for a in (1, 2, 3)],
        exam_treatment=[treatment(1, "Biopsy", D(2024, 3, 5, 9)), treatment(2, "Amputation", D(2024, 3, 5, 9)),
                        treatment(3, "Biopsy", D(2024, 4, 1, 9), aid=2),
                        treatment(4, "Biopsy", D(2024, 3, 28, 9), aid=3), treatment(5, "Biopsy", D(2024, 4, 1, 9), aid=3)],
        exam_condition=[diagnosis(1, 141, D(2024, 3, 8)), diagnosis(2, 141, D(2024, 3, 31, 15), aid=2),
                        diagnosis(3, 141, D(2024, 3, 31, 15), aid=3), diagnosis(4, 141, D(2024, 3, 20), aid=2)])
    rows = surgery_complications(t).orderBy("animal_id").collect()
    assert [(r.animal_id, r.exam_treatment_id, r.exam_condition_id, r.refined_category) for r in rows] == [
        (1, 1, 1, "Multiple"), (2, 3, 2, rows[1].surgery_category), (3, 4, 3, rows[2].surgery_category)]
    april = surgery_complications(t, (dt.date(2024, 4, 1), dt.date(2024, 4, 1))).collect()
    assert [r.exam_treatment_id for r in april] == [3]


def test_dental_repeats_are_of_one_kind_and_day(spark):
    from shelterlens.plans.surgery import dental_complications, dental_surgeries

    codes = CODES + [("condition", 150, "Ranula", None), ("condition", 151, "Dehiscence, dental", None)]
    t = make_tables(
        spark, animal=[animal(1)], code_list=codes,
        exam_treatment=[treatment(1, "Dental Extraction", D(2024, 3, 3, 9), exam=7), treatment(2, "COHAT", D(2024, 3, 3, 11), exam=8)],
        exam_condition=[diagnosis(1, 150, D(2024, 3, 5)), diagnosis(2, 151, D(2024, 3, 22)), diagnosis(3, 150, D(2024, 3, 6))])
    rows = dental_complications(t).orderBy("complication").collect()
    assert [(r.complication, r.exam_condition_id) for r in rows] == [("Dehiscence, dental", 2), ("Ranula", 1)]
    assert [(r.exam_treatment_id, r.refined_category) for r in dental_surgeries(t).collect()] == [(1, "Dental")]


def test_dashboard_covers_the_whole_previous_year(spark):
    from shelterlens.plans.surgery import surgical_report

    t = make_tables(spark, animal=[animal(1)], exam_treatment=[
        treatment(k, "Ovariohysterectomy", D(2023 + k // 12, k % 12 + 1, 5)) for k in range(16)])
    report = surgical_report(t, 2024, 3)
    months = {r.surgery_month for r in report.tables["dashboard"].collect()}
    assert months == {dt.date(2023 + k // 12, k % 12 + 1, 1) for k in range(15)}
    assert {r.surgery_month for r in report.result.collect()} == {dt.date(2023, 3, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1)}
    assert {r.report_month.year for r in report.tables["surgeries"].collect()} == {2024}


def test_kitten_report_has_the_rate_of_each_of_its_months(spark, sf001):
    from shelterlens.plans.kitten import kitten_cohort, kitten_mortality_rate, kitten_report

    t = Tables(spark, sf001)
    every = {tuple(r) for r in kitten_mortality_rate(kitten_cohort(t)).collect()}
    for year, month in [(2023, 5), (2022, 4)]:
        got = {tuple(r) for r in kitten_report(t, year, month).result.collect()}
        assert got == {r for r in every if r[0].year == year and r[0].month < month} and len(got) == 2 * (month - 1)
