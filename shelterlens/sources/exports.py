"""Clinic CSV exports and database sources.

Exports are read with a declared all-text schema (never inferred), selected by file-name
pattern, and keep the file name as lineage. Invoice dates are parsed strictly; lines whose
date cannot be read are set aside in a quarantine table rather than dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .folders import Folders

INVOICE_COLUMNS = ["invoice_date", "department", "business_name", "animal_code", "patient_name", "species",
                   "product_name", "staff_member", "case_owner"]
PATIENT_COLUMNS = ["animal_code", "animal_name", "species", "owner_first_name", "owner_last_name",
                   "master_problems", "last_visit"]
# Export header names of the clinic system, in file order, mapped to column names.
INVOICE_HEADERS = ["Invoice Date", "Department", "Business Name", "Animal Code", "Patient Name", "Species",
                   "Product Name", "Staff Member", "Case Owner"]
PATIENT_HEADERS = ["Animal Code", "Animal Name", "Species", "Owner First Name", "Owner Last Name",
                   "Master Problems", "Last Visit"]


def read_csv_export(spark: SparkSession, path: str, headers: list[str], columns: list[str],
                    pattern: str = "*") -> DataFrame:
    """Read CSV exports with a header row as text, keep the named columns (by header name), rename them and add
    ``source_file`` from the file name. ``path`` is a file or a folder, and ``pattern`` a file-name glob such as
    ``Invoice Lines-*.csv``.

    Exports gain, lose and reorder columns over the years. Files with the same header are read together and the groups
    united by column name; a column that some files lack is NULL there, and one that all lack is an error."""
    folders = Folders(spark, path)
    groups: dict[str, list[str]] = {}
    for file in folders.matching(f"{path.rstrip('/')}/{pattern}") or folders.matching(path):
        groups.setdefault(folders.first_line(file), []).append(file)
    if not groups:
        raise FileNotFoundError(f"no export like {pattern} in {path}")
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
              .option("mode", "PERMISSIVE").option("enforceSchema", False))
    parts, seen = [], set()
    for files in groups.values():
        raw = reader.csv(files)  # all text, under the names that the files themselves give
        seen.update(raw.columns)
        parts.append(raw.select(*[(F.col(f"`{h}`") if h in raw.columns else F.lit(None).cast("string")).alias(c)
                                  for h, c in zip(headers, columns)],
                                F.url_decode(F.col("_metadata.file_name")).alias("source_file")))
    if missing := [h for h in headers if h not in seen]:
        raise ValueError(f"no export has the columns {missing}")
    return reduce(DataFrame.unionByName, parts)


def read_invoice_exports(spark: SparkSession, path: str, pattern: str = "Invoice Lines-*.csv") -> DataFrame:
    return read_csv_export(spark, path, INVOICE_HEADERS, INVOICE_COLUMNS, pattern)


def parse_invoice_date(c) -> F.Column:
    """'YYYY-MM-DD HH:MM' or 'YYYY-MM-DD' (midnight) naming a real date and time; else NULL."""
    s = F.trim(F.col(c) if isinstance(c, str) else c)
    with_time = s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$")
    date_only = s.rlike(r"^\d{4}-\d{2}-\d{2}$")
    whole = F.when(with_time, F.concat(s, F.lit(":00"))).when(date_only, F.concat(s, F.lit(" 00:00:00")))
    return whole.try_cast("timestamp_ntz")  # never through a time zone, where some times don't exist


def ingest_invoices(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split invoice lines into parsed lines (``invoice_at`` replaces the text date) and a
    quarantine of lines whose date cannot be read (raw row, file name and reason). Every line
    lands in exactly one of the two; exact repeated lines are all kept."""
    parsed = lines.withColumn("invoice_at", parse_invoice_date("invoice_date"))
    good = parsed.filter(F.col("invoice_at").isNotNull()).select(
        "invoice_at", *[c for c in INVOICE_COLUMNS if c != "invoice_date"], "source_file")
    bad = (parsed.filter(F.col("invoice_at").isNull()).drop("invoice_at")
           .withColumn("reason", F.when(F.col("invoice_date").isNull() | (F.trim("invoice_date") == ""),
                                        F.lit("blank invoice date")).otherwise(F.lit("unreadable invoice date"))))
    return good, bad


def split_with(query: str) -> tuple[str, str]:
    """Split a query that starts with WITH into its named parts and the final SELECT, the first one that
    stands outside brackets and quotes."""
    depth, quote = 0, ""
    for i, c in enumerate(query):
        if quote:
            quote = "" if c == quote else quote
        elif c in "'\"":
            quote = c
        elif c in "()":
            depth += 1 if c == "(" else -1
        elif not depth and query[i:i + 6].lower() == "select" and not query[i - 1].isalnum():
            return query[:i].rstrip(), query[i:]
    raise ValueError("no SELECT after WITH")


def key_ranges(column: str, cuts: list[float]) -> list[str]:
    """SQL conditions that split a numeric key at ``cuts``. Every row, also one without a key, meets exactly one."""
    cuts = sorted({int(c) for c in cuts})
    if not cuts:
        return ["1 = 1"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *between, f"{column} >= {cuts[-1]}"]


def read_database(spark: SparkSession, url: str, table_or_query: str, partition_column: str | None = None,
                  partitions: int = 64, properties: dict | None = None) -> DataFrame:
    """Read a table or query over JDBC. With ``partition_column`` (a numeric key such as animal_id) it is read in
    ``partitions`` key ranges in parallel. They are cut at the key's quantiles, so that each holds about as many rows
    however unevenly the keys are spread. Zone-less timestamps stay zone-less."""
    reader = spark.read.option("preferTimestampNTZ", True)
    first_word = table_or_query.split(None, 1)[0].lower()
    if first_word == "with":  # the named parts go in front of the query that Spark builds around the last one
        named, query = split_with(table_or_query)
        reader, table = reader.option("prepareQuery", named), f"({query}) src"
    else:
        table = f"({table_or_query}) src" if first_word == "select" else table_or_query
    if partition_column is None:
        return reader.jdbc(url, table, properties=properties)
    keys = reader.jdbc(url, table, properties=properties).select(F.col(partition_column).cast("double"))
    cuts = keys.approxQuantile(partition_column, [k / partitions for k in range(1, partitions)], 0.1 / partitions)
    return reader.jdbc(url, table, predicates=key_ranges(partition_column, cuts), properties=properties)
