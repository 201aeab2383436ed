"""Quality of the animal register: records that probably describe the same animal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Tables

SHORTEST_MISSPELT = 4  # shorter names must be equal


def duplicate_animal_records(t: Tables) -> DataFrame:
    """Pairs of records of one species and birth day whose names are equal or differ by one character and whose sexes
    don't contradict. Records without a name or birth date are in no pair.

    Two names are one edit apart only if they are equal after at most one character is left out of each. So every
    distinct name is looked up by these shortened forms, and only names that share one are compared."""
    name = F.trim(F.regexp_replace(F.trim(F.lower("name")), "^tnr ", ""))
    records = (t.animal.select("animal_id", "species_id", F.to_date("date_of_birth").alias("born"), name.alias("name"), F.upper("sex").alias("sex"))
               .filter("born is not null and name <> ''"))
    same = ["species_id", "born"]
    names = records.select(*same, "name").distinct().filter(F.length("name") >= SHORTEST_MISSPELT)
    shortened = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(
        F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    forms = names.withColumn("form", F.explode(F.array_distinct(F.array_append(shortened, F.col("name")))))
    close = (forms.join(forms.withColumnRenamed("name", "other_name"), [*same, "form"])
             .filter((F.col("name") < F.col("other_name")) & (F.levenshtein("name", "other_name") == 1))
             .select(*same, "name", "other_name").distinct())
    others = records.select(*same, F.col("name").alias("other_name"), F.col("animal_id").alias("other_id"), F.col("sex").alias("other_sex"))
    equal = (records.join(others.withColumnRenamed("other_name", "name"), [*same, "name"]).filter("animal_id < other_id")
             .withColumn("name_distance", F.lit(0)))
    misspelt = records.join(close, [*same, "name"]).join(others, [*same, "other_name"]).withColumn("name_distance", F.lit(1))
    pairs = equal.unionByName(misspelt.drop("other_name"))
    contradict = F.coalesce(F.concat("sex", "other_sex").isin("FM", "MF"), F.lit(False))
    return pairs.filter(~contradict).select(F.least("animal_id", "other_id").alias("animal_id"),
                                            F.greatest("animal_id", "other_id").alias("other_animal_id"), "name_distance")
