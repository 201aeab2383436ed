"""Finished stays for outside researchers, without names, ids, exact dates or small groups."""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import day_diff, life_stage
from ..session import stored
from ..sources.tables import Tables, animals

SMALLEST_GROUP = 10
TRAITS = ["species", "sex", "age_group", "intake_year", "intake_type"]


class Release(NamedTuple):
    """``stays`` may be shared. ``keys`` (animal_id, animal_key) leads back to the animals and must not be; it is written
    to a folder of its own. ``counts`` has the number of stays released and withheld."""

    stays: DataFrame
    keys: DataFrame
    counts: DataFrame


def research_release(t: Tables, keys: DataFrame | None = None) -> Release:
    """Stays that ended, with coarse traits and days in care. A stay is withheld if fewer than ``SMALLEST_GROUP`` animals
    share its traits. Animals get random keys, or those of an earlier release, so that both can be linked."""
    known = animals(t).select("animal_id", "species", "sex", "date_of_birth")
    new = known.select("animal_id").distinct()
    if keys is not None:
        new = new.join(keys, "animal_id", "left_anti")
    new = new.withColumn("animal_key", F.uuid())
    keys = stored(new if keys is None else keys.select("animal_id", "animal_key").unionByName(new), "animal-keys")  # random: drawn once

    sex, kind = F.upper("sex"), F.lower(F.trim("intake_type"))
    age = (F.when(F.col("date_of_birth").isNull(), "Unknown")
           .when(life_stage("date_of_birth", "intake_at", "species") == "Adult", "Adult").otherwise("Young"))
    stays = (t.visit.filter("outcome_at >= intake_at").join(known, "animal_id").select(
        "animal_id", "species", F.when(sex.isin("F", "M"), sex).otherwise("U").alias("sex"), age.alias("age_group"),
        F.year("intake_at").alias("intake_year"), F.coalesce(kind, F.lit("unknown")).alias("intake_type"), "outcome_type",
        day_diff("intake_at", "outcome_at").alias("days_in_care")))
    groups = stays.groupBy(*[F.col(c).alias(f"__{c}") for c in TRAITS]).agg(F.countDistinct("animal_id").alias("__animals"))
    sized = stays.join(groups, reduce(and_, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in TRAITS]))
    large = F.col("__animals") >= SMALLEST_GROUP
    counts = stored(sized.agg(F.count_if(large).alias("released"), F.count_if(~large).alias("withheld")), "release-counts")
    shared = sized.filter(large).join(keys, "animal_id").select("animal_key", *TRAITS, "outcome_type", "days_in_care")
    # In random order, as neighbouring rows could otherwise tell which ids or dates are close.
    return Release(stored(shared.orderBy(F.xxhash64("animal_key", "days_in_care")), "research-release"), keys, counts)


RELEASED_STAYS = """
WITH s AS (
  SELECT v.animal_id, l.label AS species, CASE WHEN upper(a.sex) IN ('F', 'M') THEN upper(a.sex) ELSE 'U' END AS sex,
         CASE WHEN a.date_of_birth IS NULL THEN 'Unknown'
              WHEN datediff('day', date_trunc('week', CAST(a.date_of_birth AS DATE) + 1), date_trunc('week', CAST(v.intake_at AS DATE) + 1)) >= 140
              THEN 'Adult' ELSE 'Young' END AS age_group,
         CAST(year(v.intake_at) AS INT) AS intake_year, coalesce(lower(trim(v.intake_type)), 'unknown') AS intake_type, v.outcome_type,
         CAST(CAST(v.outcome_at AS DATE) - CAST(v.intake_at AS DATE) AS INT) AS days_in_care
  FROM visit v JOIN animal a USING (animal_id)
       LEFT JOIN (SELECT DISTINCT code_id, label FROM code_list WHERE code_set = 'species') l ON l.code_id = a.species_id
  WHERE v.outcome_at >= v.intake_at
)
SELECT * EXCLUDE (animal_id, n) FROM (
  SELECT s.*, (SELECT count(DISTINCT o.animal_id) FROM s o WHERE o.species IS NOT DISTINCT FROM s.species AND o.sex = s.sex
               AND o.age_group = s.age_group AND o.intake_year = s.intake_year AND o.intake_type = s.intake_type) AS n FROM s
) WHERE n >= 10
"""
