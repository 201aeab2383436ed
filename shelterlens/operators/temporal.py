"""Time-aware joins and month expansion: band (range) joins, as-of lookups, month spines.

Design notes for scale:

* A band join on the animal alone would compare every pair of one animal's rows, and a
  single placeholder animal can own a large share of a table. Both sides therefore
  also join on a coarse time bucket: the anchor side is bucketed by date, the event
  side is exploded to the few buckets its band can reach, and the exact band is a
  residual predicate. Work per key is bounded by the rows within one bucket.
* As-of lookups ("latest anchor strictly before each event") build no pairs: events and
  anchors are put in one order per animal and day and the last anchor is carried forward.
  What earlier days leave over comes from a per-animal day table whose size is bounded by
  the calendar, not by the data volume. They also answer "is there one" and "which is nearest".
* Month expansion never uses a driver loop: spines come from ``sequence`` over
  aggregated bounds, and rows are exploded only to the months they can affect.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import month_start


def month_seq(start, end) -> Column:
    """Array of month starts from ``start`` to ``end`` (dates); empty when start > end."""
    s, e = F.col(start) if isinstance(start, str) else start, F.col(end) if isinstance(end, str) else end
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>"))


def day_seq(start, end) -> Column:
    s, e = F.col(start) if isinstance(start, str) else start, F.col(end) if isinstance(end, str) else end
    return F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>"))


def month_spine(bounds: DataFrame, lo: str, hi: str, name: str = "report_month") -> DataFrame:
    """One row per month start between the month of ``lo`` and of ``hi`` in a one-row frame."""
    return bounds.select(F.explode(month_seq(month_start(lo), month_start(hi))).alias(name))


def spine_of(df: DataFrame, col: str, name: str = "report_month") -> DataFrame:
    """Month spine spanning the non-NULL values of a date or timestamp column."""
    b = df.agg(F.min(col).alias("__lo"), F.max(col).alias("__hi")).filter(F.col("__lo").isNotNull())
    return month_spine(b, "__lo", "__hi", name)


def missing_months(rows: DataFrame, groups: DataFrame, spine: DataFrame) -> DataFrame:
    """The months of ``spine`` (one column) in which a group of ``groups`` has no row in ``rows``. Groups and months are
    few, whatever the number of rows; a month and group that are there get nothing."""
    keys, month = groups.columns, spine.columns[0]
    there = rows.select(*keys, month).distinct()
    return groups.distinct().crossJoin(F.broadcast(spine)).join(there, [*keys, month], "left_anti")


def _bucket_size(lo: int, hi: int) -> int:
    return max(7, math.ceil((hi - lo + 1) / 12))


def band_join(events: DataFrame, anchors: DataFrame, key: str, event_ts: str, anchor_ts: str,
              lo: int, hi: int | None, how: str = "inner") -> DataFrame:
    """Pairs of an event and an anchor of the same ``key`` whose calendar-day gap
    ``date(event) - date(anchor)`` lies in [lo, hi] (``hi`` None: unbounded above).

    Column names of the two sides must be distinct apart from ``key``. The result has
    the columns of both sides plus ``day_gap``.
    """
    gap = F.datediff(F.to_date(events[event_ts]), F.to_date(anchors[anchor_ts]))
    if hi is None:
        cond = events[key] == anchors[key]
        j = events.join(anchors, cond & (gap >= lo), how)
        return j.drop(anchors[key]).withColumn("day_gap", F.datediff(F.to_date(event_ts), F.to_date(anchor_ts)))
    size = _bucket_size(lo, hi)
    a = anchors.withColumn("__b", F.floor(F.unix_date(F.to_date(anchor_ts)) / size))
    ed = F.unix_date(F.to_date(events[event_ts]))
    e = events.withColumn("__b", F.explode(F.sequence(F.floor((ed - hi) / size), F.floor((ed - lo) / size))))
    gap = F.datediff(F.to_date(e[event_ts]), F.to_date(a[anchor_ts]))
    j = e.join(a, (e[key] == a[key]) & (e["__b"] == a["__b"]) & gap.between(lo, hi), how)
    return (j.drop(a[key]).drop(a["__b"]).drop(e["__b"])
            .withColumn("day_gap", F.datediff(F.to_date(event_ts), F.to_date(anchor_ts))))


def latest_before(events: DataFrame, anchors: DataFrame, key: str, event_ts: str, anchor_ts: str,
                  anchor_id: str, payload: Sequence[str] = (), how: str = "inner") -> DataFrame:
    """For each event row, the anchor of the same ``key`` with the greatest ``anchor_ts`` strictly
    before ``event_ts`` (ties: smallest ``anchor_id``).

    Returns the event columns plus the ``anchor_ts``, ``anchor_id`` and ``payload`` columns of the
    chosen anchor. Events without one are dropped, or kept with NULLs when ``how`` is "left".
    """
    return _carried(events, anchors, key, event_ts, anchor_ts, anchor_id, payload, how, forward=True)


def earliest_at_or_after(events: DataFrame, anchors: DataFrame, key: str, event_ts: str, anchor_ts: str,
                         anchor_id: str, payload: Sequence[str] = (), how: str = "inner") -> DataFrame:
    """For each event row, the anchor of the same ``key`` with the smallest ``anchor_ts`` at or after
    ``event_ts`` (ties: smallest ``anchor_id``). Columns and ``how`` are as in ``latest_before``."""
    return _carried(events, anchors, key, event_ts, anchor_ts, anchor_id, payload, how, forward=False)


def _carried(events: DataFrame, anchors: DataFrame, key: str, event_ts: str, anchor_ts: str, anchor_id: str,
             payload: Sequence[str], how: str, forward: bool) -> DataFrame:
    """Sweep each key's events and anchors in time order (backwards unless ``forward``) and carry the last anchor on."""
    fields = [anchor_ts, anchor_id, *payload]
    sign = -F.col(anchor_id) if forward else F.col(anchor_id)  # the smallest id comes last among ties
    found = F.struct(F.col(anchor_ts).alias("at"), sign.alias("rank"), *[F.col(c).alias(f"a{i}") for i, c in enumerate(fields)])
    rows = events.select(F.col(key).alias("__k"), F.col(event_ts).alias("__at"), F.struct(*[F.col(c).alias(f"e{i}") for i, c in enumerate(events.columns)]).alias("__event"))
    marks = anchors.select(F.col(key).alias("__k"), F.col(anchor_ts).alias("__at"), found.alias("__anchor"))
    usable = F.col("__k").isNotNull() & F.col("__at").isNotNull()
    both = (rows.unionByName(marks.filter(usable), allowMissingColumns=True)
            .withColumn("__day", F.to_date("__at")))

    def carry(column, partition, order, until):
        w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, until)
        return F.last(column, ignorenulls=True).over(w)

    # At one instant an event goes before the anchors when they must be earlier, and after them when they may be equal.
    if forward:
        order, day = [F.col("__at"), F.col("__event").isNull(), F.col("__anchor")], F.col("__day")
    else:
        order, day = [F.col("__at").desc(), F.col("__event").isNotNull(), F.col("__anchor").desc()], F.col("__day").desc()
    same_day = both.withColumn("__same", carry("__anchor", ["__k", "__day"], order, Window.currentRow)).filter(F.col("__event").isNotNull())
    nearest = F.max("__anchor") if forward else F.min("__anchor")
    days = both.filter(usable).groupBy("__k", "__day").agg(nearest.alias("__nearest"))
    days = days.select("__k", "__day", carry("__nearest", ["__k"], [day], -1).alias("__other")).filter(F.col("__other").isNotNull())
    out = same_day.join(days, ["__k", "__day"], "left").withColumn("__pick", F.when(usable, F.coalesce("__same", "__other")))
    if how == "inner":
        out = out.filter(F.col("__pick").isNotNull())
    return out.select(*[F.col(f"__event.e{i}").alias(c) for i, c in enumerate(events.columns)],
                      *[F.col(f"__pick.a{i}").alias(c) for i, c in enumerate(fields)])
