"""Ordered-sequence operators that stay balanced when one key owns a huge share of rows.

``next_row`` is LEAD over a key's rows without a window over the whole key: rows are
windowed per (key, day), and the last row of each day looks up the first row of the
key's next day with data through a per-key day table whose size is bounded by the
calendar (days with data), not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_row(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str] = (),
             carry: Sequence[str] = (), prefix: str = "next_") -> DataFrame:
    """Add ``next_<ts>`` (and ``next_<c>`` for each ``carry`` column): the following row of the
    same ``keys`` in (ts, *tiebreak) order, NULL for the key's last row. Rows must be distinct
    in (keys, ts, *tiebreak)."""
    return _neighbour(df, keys, ts, tiebreak, carry, prefix, F.lead, F.min)


def previous_row(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str] = (),
                 carry: Sequence[str] = (), prefix: str = "previous_") -> DataFrame:
    """Like ``next_row`` for the row before; NULL for the key's first row."""
    return _neighbour(df, keys, ts, tiebreak, carry, prefix, F.lag, F.max)


def _neighbour(df, keys, ts, tiebreak, carry, prefix, beside, nearest) -> DataFrame:
    """The row ``beside`` each one within its day, else the ``nearest`` row of the closest other day with data."""
    keys, tiebreak, carry = list(keys), list(tiebreak), list(carry)
    fields = [ts, *tiebreak, *[c for c in carry if c not in tiebreak and c != ts]]
    d = df.withColumn("__day", F.to_date(ts))
    w_day = Window.partitionBy(*keys, "__day").orderBy(*[F.col(c) for c in [ts, *tiebreak]])
    rec = F.struct(*[F.col(c).alias(c) for c in fields])
    d = d.withColumn("__in_day", beside(rec).over(w_day))
    days = d.groupBy(*keys, "__day").agg(nearest(rec).alias("__edge"))
    w_key = Window.partitionBy(*keys).orderBy("__day")
    days = days.withColumn("__other_day", beside("__edge").over(w_key)).select(*keys, "__day", "__other_day")
    out = d.join(days, [*keys, "__day"], "left").withColumn("__row", F.coalesce("__in_day", "__other_day"))
    for c in [ts, *carry]:
        out = out.withColumn(prefix + c, F.col("__row")[c])
    return out.drop("__day", "__in_day", "__other_day", "__row")


def sequence_number(df: DataFrame, keys: Sequence[str], ts: str, order: Sequence, name: str = "seq") -> DataFrame:
    """ROW_NUMBER per key in (ts, *order) order, computed without a window over the whole key:
    rows are numbered within (key, day) and offset by the count of the key's earlier days,
    taken from a per-key day table bounded by the calendar."""
    keys = list(keys)
    d = df.withColumn("__day", F.to_date(ts))
    w_day = Window.partitionBy(*keys, "__day").orderBy(F.col(ts), *order)
    d = d.withColumn("__rn", F.row_number().over(w_day))
    per_day = d.groupBy(*keys, "__day").agg(F.count(F.lit(1)).alias("__n"))
    w_key = Window.partitionBy(*keys).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("__off", F.coalesce(F.sum("__n").over(w_key), F.lit(0)))
    out = d.join(per_day.select(*keys, "__day", "__off"), [*keys, "__day"])
    return out.withColumn(name, (F.col("__off") + F.col("__rn")).cast("long")).drop("__day", "__rn", "__off")


def merge_intervals(df: DataFrame, keys: Sequence[str], start: str, end: str, gap=None,
                    count_name: str = "members") -> DataFrame:
    """Merge each key's intervals that overlap or start within ``gap`` (a Column expression
    interval, or None for touching only) after a running end into islands.

    Two-level sweep: islands are first formed within (key, month of start), then the far fewer
    monthly islands are swept per key, so no task holds all rows of a hot key.
    Returns keys, start, end and the number of merged input rows.
    """
    keys = list(keys)

    def sweep(frame: DataFrame, part: list[str], cnt: str) -> DataFrame:
        w = Window.partitionBy(*part).orderBy(F.col(start), F.col(end))
        prev_max = F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1))
        reach = prev_max if gap is None else prev_max + gap
        flag = F.when(prev_max.isNull() | (F.col(start) > reach), 1).otherwise(0)
        frame = frame.withColumn("__new", flag)
        frame = frame.withColumn("__isl", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        return (frame.groupBy(*part, "__isl")
                .agg(F.min(start).alias(start), F.max(end).alias(end), F.sum(cnt).alias(cnt))
                .drop("__isl"))

    d = df.select(*keys, start, end).withColumn(count_name, F.lit(1).cast("long"))
    d = d.withColumn("__m", F.trunc(F.to_date(start), "month"))
    level1 = sweep(d, [*keys, "__m"], count_name).drop("__m")
    return sweep(level1, keys, count_name)
