"""Sinks and sources: archive reruns, CSV export round trips, and streams that resume."""

import pytest
import datetime as dt
import os

import pandas as pd

from oracle import rows_of, spark_rows


def test_invoice_exports_round_trip(spark, sf001, scratch):
    from shelterlens.sources.exports import INVOICE_HEADERS, read_invoice_exports

    inv = pd.read_parquet(os.path.join(sf001, "clinic_invoice.parquet"))
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    for name, part in inv.groupby("source_file"):
        part.drop(columns="source_file").set_axis(INVOICE_HEADERS, axis=1).to_csv(os.path.join(folder, name), index=False)
    pd.DataFrame({"x": [1]}).to_csv(os.path.join(folder, "Animals.csv"), index=False)
    back = read_invoice_exports(spark, folder)
    norm = inv.where(inv.notna(), None)
    norm = norm.replace("", None)
    assert spark_rows(back.select(*inv.columns)) == rows_of(norm.itertuples(index=False))


def _split(base, table, folder, parts):
    df = pd.read_parquet(os.path.join(base, f"{table}.parquet"))
    os.makedirs(folder, exist_ok=True)
    # Late rows: files are written newest-first, so older rows arrive after newer ones.
    df = df.sort_values(df.columns[-2] if table == "status_history" else df.columns[-1], ascending=False)
    chunks = [df.iloc[i::parts] for i in range(parts)]
    return chunks


def test_shelter_source_load_counts(spark, odd):
    from shelterlens import jobs

    got = {r.table_name: r for r in jobs.shelter_source_load(spark, odd).collect()}
    for name, r in got.items():
        df = pd.read_parquet(os.path.join(odd, f"{name}.parquet"))
        assert r.rows_read == len(df)
        assert r.exact_repeats == len(df) - len(df.drop_duplicates())
        assert r.rows_kept + r.rows_quarantined == r.rows_read


def test_schema_mismatch_is_rejected(spark, scratch):
    import pytest

    from shelterlens.sources.tables import SchemaMismatch, read_table

    path = os.path.join(scratch, "animal.parquet")
    spark.createDataFrame([(1, "x")], "animal_id string, name string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "animal")


def test_export_columns_are_found_by_name_and_times_kept(spark, scratch):
    from shelterlens.sources.exports import ingest_invoices, read_invoice_exports, split_with

    with open(f"{scratch}/Invoice Lines-2024-03.csv", "w") as out:  # a made-up export with a new column first
        out.write("New,Department,Invoice Date,Business Name,Animal Code,Patient Name,Species,Product Name,Case Owner,Staff Member\n"
                  "x,Clinic,2024-03-10 02:30,Biz,1,Pip,Feline,Feline Spay,Owner,Staff\n")
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        row = ingest_invoices(read_invoice_exports(spark, scratch))[0].first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (str(row.invoice_at), row.staff_member, row.case_owner) == ("2024-03-10 02:30:00", "Staff", "Owner")
    assert split_with("WITH a AS (SELECT 1 AS x) SELECT x FROM a") == ("WITH a AS (SELECT 1 AS x)", "SELECT x FROM a")


def test_exports_with_different_headers_load_together(spark, scratch):
    from shelterlens.sources.exports import INVOICE_HEADERS, read_invoice_exports

    for year, headers in ((2019, INVOICE_HEADERS[:-1]), (2021, INVOICE_HEADERS), (2023, [*INVOICE_HEADERS[::-1], "Note"])):
        pd.DataFrame([{h: f" {h}, \"{year}\"\né" for h in headers}] * 2).to_csv(f"{scratch}/Invoice Lines-{year}-01.csv", index=False)
    rows = read_invoice_exports(spark, scratch).collect()
    assert len(rows) == 6
    for r in rows:
        year = r.source_file[14:18]
        assert r.department == f' Department, "{year}"\né'
        assert r.case_owner == (None if year == "2019" else f' Case Owner, "{year}"\né')
    with pytest.raises(ValueError):
        read_invoice_exports(spark, scratch, "Invoice Lines-2019*")


def test_key_ranges_hold_every_row_once_and_about_as_many(spark):
    from shelterlens.sources.exports import key_ranges

    keys = spark.range(10000).selectExpr("IF(id < 9000, 5000000 + id, id * 1000000) AS k").unionAll(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    cuts = keys.approxQuantile("k", [i / 8 for i in range(1, 8)], 0.01)
    counts = [keys.filter(p).count() for p in key_ranges("k", cuts)]
    assert sum(counts) == 10001 and len(counts) == 8 and max(counts) < 1.3 * 10001 / 8
    assert [keys.filter(p).count() for p in key_ranges("k", [])] == [10001]
