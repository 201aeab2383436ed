"""Connected components and one-dimensional clustering on DataFrames.

``connected_components`` contracts the graph: each vertex joins the neighbour that comes first in a
pseudorandom order, edges are rewritten to the chosen representatives and repeated ones dropped. The
graph shrinks by a constant factor in expectation, so even a long path needs few rounds, and the
loop ends only when no edge is left. Each round is written to the cluster's shared folder; the
driver reads one row count per round.

``time_islands`` links events of the same key whose times are within a gap, transitively.
In one dimension, the components of "within the gap" are exactly the runs of consecutive
events with gaps inside the limit, so no pairs are built: a sweep in time order is enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(vertex, component) for every vertex in ``edges``; component = smallest vertex of the component.
    Edges with a null end are ignored; a vertex that only links to itself is its own component."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    left, turn, chosen = stored(e.distinct(), "edges"), 0, []
    while True:
        # A star is gone after two rounds of one order; a new order breaks up long sorted paths.
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn // 2)).alias("h"), F.col(c).alias("v"))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = (both.groupBy("a").agg(F.min(order("b")).alias("m"))
                 .select(F.col("a").alias("vertex"), F.least(order("a"), F.col("m"))["v"].alias("parent")))
        chosen.append(stored(first, "parents"))
        ends = [chosen[-1].select(F.col("vertex").alias(c), F.col("parent").alias(f"p{c}")) for c in "ab"]
        left = stored(left.join(ends[0], "a").join(ends[1], "b").filter("pa != pb")
                      .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "edges")
        turn += 1
        if left.isEmpty():
            break
    roots = chosen.pop()
    while chosen:
        above = roots.select(F.col("vertex").alias("parent"), F.col("parent").alias("root"))
        roots = (chosen.pop().join(above, "parent", "left")
                 .select("vertex", F.coalesce("root", "parent").alias("parent")))
        if len(chosen) % 6 == 5:
            roots = stored(roots, "roots")
    smallest = roots.groupBy("parent").agg(F.min("vertex").alias("component"))
    return roots.join(smallest, "parent").select("vertex", "component")


def time_islands(df: DataFrame, keys: Sequence[str], ts: str, gap_days: int) -> DataFrame:
    """Add ``island`` (the first day of the run) to each row: runs of rows of the same ``keys``
    ordered by ``ts`` whose consecutive calendar-day gaps are at most ``gap_days``.

    Two-level sweep: runs are formed inside (keys, month), then the far fewer monthly runs are
    merged per key, so no task holds all rows of a busy key."""
    keys = list(keys)
    d = df.withColumn("__day", F.to_date(ts)).withColumn("__m", F.trunc(F.to_date(ts), "month"))

    def run_ids(frame, part, start, end, name):
        w = Window.partitionBy(*part).orderBy(F.col(start), F.col(end))
        prev = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
        new = F.when(prev.isNull() | (F.datediff(F.col(start), prev) > gap_days), 1).otherwise(0)
        frame = frame.withColumn("__new", new)
        return frame.withColumn(name, F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("__new")

    rows = run_ids(d, [*keys, "__m"], "__day", "__day", "__r1")
    runs = rows.groupBy(*keys, "__m", "__r1").agg(F.min("__day").alias("__s"), F.max("__day").alias("__e"))
    runs = run_ids(runs, keys, "__s", "__e", "__r2")
    runs = runs.withColumn("island", F.min("__s").over(Window.partitionBy(*keys, "__r2")))
    return rows.join(runs.select(*keys, "__m", "__r1", "island"), [*keys, "__m", "__r1"]).select(*df.columns, "island")
