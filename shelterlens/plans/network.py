"""Connected structures: staff teams and infectious-disease clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components, time_islands
from ..operators.temporal import latest_before
from ..sources.tables import Tables, codes
from .clinical import condition_labels, disease_group


def staff_team_components(t: Tables) -> DataFrame:
    """Groups of staff linked by operating together as surgeon and assistant."""
    edges = (t.exam_treatment.filter(F.col("performed_by").isNotNull() & F.col("assistant_id").isNotNull()
                                     & (F.col("performed_by") != F.col("assistant_id")))
             .select("performed_by", "assistant_id").distinct())
    cc = connected_components(edges, "performed_by", "assistant_id")
    size = cc.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return cc.join(size, "component").select(F.col("vertex").alias("staff_id"),
                                             F.col("component").alias("component_id"), "size")


def outbreak_clusters(t: Tables, gap_days: int = 14) -> DataFrame:
    """Animals with the same infectious disease that were at the same location (not foster care)
    at their case times within ``gap_days`` of each other, linked transitively; clusters of at
    least two animals, identified by their smallest animal id.

    A case is an animal's first diagnosis of a disease group; its location is the latest
    location row at or before the diagnosis (ties: larger location id)."""
    dx = (t.exam_condition.join(condition_labels(t), "condition_id", "left")
          .withColumn("disease", disease_group("condition")).filter(F.col("disease") != "other"))
    cases = dx.groupBy("animal_id", "disease").agg(F.min("created_at").alias("case_at"))
    cases = cases.withColumn("__probe", F.col("case_at") + F.expr("INTERVAL 1 MICROSECOND"))
    locs = (t.location_history.distinct()
            .select("animal_id", "updated_at", "location_id", (-F.col("location_id")).alias("__neg_loc")))
    placed = latest_before(cases, locs, "animal_id", "__probe", "updated_at", "__neg_loc", ["location_id"])
    labels = codes(t, "location").select(F.col("code_id").cast("int").alias("location_id"), F.col("label").alias("__loc"))
    placed = placed.join(labels, "location_id", "left").filter(~F.col("__loc").eqNullSafe("Fosters"))
    runs = time_islands(placed.select("disease", "location_id", "animal_id", "case_at"),
                        ["disease", "location_id"], "case_at", gap_days)
    keys = ["disease", "location_id", "island"]
    sizes = (runs.groupBy(*keys).agg(F.min("animal_id").alias("cluster_id"), F.max("animal_id").alias("__hi"))
             .filter(F.col("cluster_id") != F.col("__hi")))
    return runs.join(sizes, keys).select("disease", "cluster_id", "animal_id", "case_at")
