"""Declared schemas and loading of the shelter and clinic source tables.

Every table is read with its declared schema and checked on load, so a changed
extract fails fast instead of silently producing wrong reports. Reads are lazy:
Catalyst prunes columns and pushes filters into the Parquet scans of each report.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, S, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "animal": _schema(("animal_id", L), ("name", S), ("species_id", I), ("sex", S),
                      ("date_of_birth", TS)),
    "visit": _schema(("visit_id", L), ("animal_id", L), ("intake_type", S), ("intake_subtype", S),
                     ("intake_subtype_id", I), ("intake_at", TS), ("outcome_at", TS),
                     ("outcome_type", S)),
    "intake_status": _schema(("operation_record_id", L), ("status_id", I), ("status_at", TS)),
    "status_history": _schema(("animal_id", L), ("stage_id", I), ("status", S), ("updated_at", TS),
                              ("operation_primary_id", L)),
    "location_history": _schema(("animal_id", L), ("location_id", I), ("updated_at", TS)),
    "exam_condition": _schema(("exam_condition_id", L), ("exam_id", L), ("animal_id", L),
                              ("condition_id", I), ("created_at", TS), ("diagnosed_at", TS)),
    "exam_treatment": _schema(("exam_treatment_id", L), ("exam_id", L), ("animal_id", L),
                              ("treatment_id", I), ("medication", S), ("status_at", TS),
                              ("created_at", TS), ("site_id", I), ("performed_by", L),
                              ("assistant_id", L)),
    "euthanasia": _schema(("animal_id", L), ("created_at", TS)),
    "adoption": _schema(("animal_id", L), ("release_date", TS)),
    "code_list": _schema(("code_set", S), ("code_id", L), ("label", S), ("label2", S)),
    "clinic_patient": _schema(("animal_code", S), ("animal_name", S), ("species", S),
                              ("owner_first_name", S), ("owner_last_name", S),
                              ("master_problems", S), ("last_visit", S)),
    "clinic_invoice": _schema(("invoice_date", S), ("department", S), ("business_name", S),
                              ("animal_code", S), ("patient_name", S), ("species", S),
                              ("product_name", S), ("staff_member", S), ("case_owner", S),
                              ("source_file", S)),
}

SHELTER_TABLES = ["animal", "visit", "intake_status", "status_history", "location_history",
                  "exam_condition", "exam_treatment", "euthanasia", "adoption", "code_list"]
CLINIC_TABLES = ["clinic_patient", "clinic_invoice"]


class SchemaMismatch(ValueError):
    """A source table does not have its declared columns and types."""


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail on a missing column or a type change; return the declared columns in order."""
    declared = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(f"{f.name}: expected {f.dataType.simpleString()}, "
                            f"found {actual[f.name].simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``{base}/{name}.parquet`` and check its schema."""
    return check_schema(spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet"), name)


@dataclass
class Tables:
    """Lazily loaded source tables of one extract folder."""

    spark: SparkSession
    base: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def override(self, **frames: DataFrame) -> "Tables":
        """A copy whose named tables are replaced (for example by persisted inputs)."""
        t = Tables(self.spark, self.base, dict(self._cache))
        for k, v in frames.items():
            t._cache[k] = check_schema(v, k)
        return t


def load_tables(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def codes(t: Tables, code_set: str) -> DataFrame:
    """(code_id, label) of one code set. Code sets are small fixed vocabularies, so they are
    broadcast; repeated copies of a code collapse to one row."""
    c = (t.code_list.filter(F.col("code_set") == code_set)
         .select(F.col("code_id"), F.col("label"), F.col("label2"))
         .dropDuplicates(["code_id"]))
    return F.broadcast(c)


def animals(t: Tables) -> DataFrame:
    """Animals with species label and birth date as a date:
    animal_id, name, species, sex, date_of_birth."""
    sp = codes(t, "species").select(F.col("code_id").cast("int").alias("species_id"),
                                    F.col("label").alias("species"))
    return (t.animal.join(sp, "species_id", "left")
            .select("animal_id", "name", "species", "sex",
                    F.to_date("date_of_birth").alias("date_of_birth")))


def labelled(df: DataFrame, t: Tables, code_set: str, id_col: str, label_col: str) -> DataFrame:
    """Attach the label of ``id_col`` from a code set (left join on a broadcast vocabulary)."""
    c = codes(t, code_set).select(F.col("code_id").alias("__code"), F.col("label").alias(label_col))
    return (df.join(c, F.col(id_col).cast("long") == F.col("__code"), "left").drop("__code"))
