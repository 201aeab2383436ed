"""Scalar Column expressions shared by the reports.

All are native Spark expressions (no Python UDFs), so they stay inside whole-stage
code generation. Day and week differences follow the boundary-counting convention
of the shelter database: a day difference counts midnights crossed and a week
difference counts Sundays crossed, so Saturday 23:59 to Sunday 00:01 is one day
and one week.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import vocab


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_diff(start, end) -> Column:
    """Calendar days from ``start`` to ``end`` (midnights crossed)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def week_diff(start, end) -> Column:
    """Sundays crossed from ``start`` to ``end`` (1970-01-01 was a Thursday)."""
    def week_index(c):
        return F.floor((F.unix_date(F.to_date(_col(c))) + F.lit(4)) / F.lit(7))
    return (week_index(end) - week_index(start)).cast("int")


def month_start(c) -> Column:
    """First day of the month of ``c`` as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_end_midnight(month) -> Column:
    """00:00 on the last day of the month that starts at ``month``."""
    return F.last_day(_col(month)).cast("timestamp_ntz")


def as_ntz(date_col) -> Column:
    """A date as a zone-less timestamp at midnight."""
    return F.to_date(_col(date_col)).cast("timestamp_ntz")


def microseconds(ts) -> Column:
    """Microseconds from 1970 to a zone-less timestamp, whatever the session's time zone."""
    since = _col(ts) - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")


def at_microseconds(count) -> Column:
    """The zone-less timestamp so many ``microseconds`` after 1970."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + _col(count) * F.expr("INTERVAL '0.000001' SECOND")


def report_month(ts, month_end: str = "inclusive") -> Column:
    """The reporting month a timestamp belongs to, or NULL.

    ``inclusive``: [M, E] with E = 00:00 on the last day, so later times on the
    last day belong to no month. ``exclusive``: [M, E). ``full_day``: the whole
    calendar month.
    """
    ts = _col(ts)
    m = month_start(ts)
    last = F.last_day(F.to_date(ts))
    on_last_day = F.to_date(ts) == last
    midnight = ts == F.to_date(ts).cast("timestamp_ntz")
    if month_end == "full_day":
        keep = F.lit(True)
    elif month_end == "inclusive":
        keep = ~on_last_day | midnight
    elif month_end == "exclusive":
        keep = ~on_last_day
    else:
        raise ValueError(f"unknown month_end {month_end!r}")
    return F.when(ts.isNotNull() & keep, m)


def canonical_intake(c) -> Column:
    """Canonical spelling of a qualifying intake type, compared case-insensitively with
    trailing spaces ignored; NULL for any other type."""
    key = F.lower(F.rtrim(_col(c)))
    expr = None
    for name in vocab.QUALIFYING_INTAKES:
        cond = key == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def intake_sort_key(c) -> Column:
    """Case-insensitive ordering key of an intake type (lower case, trailing spaces cut)."""
    return F.lower(F.rtrim(_col(c)))


def life_stage(dob, at, species) -> Column:
    """'Adult' from 20 Sundays crossed since birth; otherwise Kitten for cats, else Puppy."""
    weeks = week_diff(dob, at)
    return (F.when(weeks >= 20, F.lit("Adult"))
            .when(_col(species) == "Cat", F.lit("Kitten"))
            .otherwise(F.lit("Puppy")))


def age_band(weeks) -> Column:
    """Kitten age band by whole weeks of age, or NULL outside 0-20 weeks."""
    w = _col(weeks)
    expr = None
    for label, lo, hi in vocab.KITTEN_BANDS:
        cond = w.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def round_half_even(c, digits: int) -> Column:
    """Round half to even, as pandas does for percentages (3.125 -> 3.12)."""
    return F.bround(_col(c).cast("double"), digits)


def percent(num, den, digits: int, on_zero=None) -> Column:
    """100 * num / den rounded half-even; ``on_zero`` (default NULL) when den is 0."""
    value = round_half_even(F.lit(100.0) * _col(num) / _col(den), digits)
    zero = F.lit(on_zero).cast("double") if on_zero is not None else F.lit(None).cast("double")
    return F.when(_col(den) == 0, zero).otherwise(value)


def full_name(first, last) -> Column:
    """First and last name joined by a space; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def species_group(species) -> Column:
    """Cat, Dog or 'Special Species'; NULL stays NULL."""
    s = _col(species)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s.isin("Cat", "Dog"), s)
            .otherwise(F.lit("Special Species")))


def share_group(group) -> Column:
    """'special' for Special Species, else 'cat_dog' (NULL included)."""
    return F.when(_col(group) == "Special Species", F.lit("special")).otherwise(F.lit("cat_dog"))


def impute_sex(sex, procedure) -> Column:
    """Unknown sex becomes F after an ovariohysterectomy and M after an orchidectomy."""
    s, p = _col(sex), _col(procedure)
    return (F.when((s == "U") & (p == "Ovariohysterectomy"), F.lit("F"))
            .when((s == "U") & (p == "Orchidectomy"), F.lit("M"))
            .otherwise(s))


def procedure_category(med, neuter=vocab.NEUTER, dental=vocab.DENTAL_LABELLED) -> Column:
    """Spay, Neuter, Dental or Other from a trimmed procedure name."""
    m = _col(med)
    return (F.when(m.isin(*vocab.SPAY), F.lit("Spay"))
            .when(m.isin(*neuter), F.lit("Neuter"))
            .when(m.isin(*dental), F.lit("Dental"))
            .otherwise(F.lit("Other")))


def bucket_flag(cond) -> Column:
    """1 where ``cond`` holds, else 0 (NULL gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def period_label(c, style: str = "month_year") -> Column:
    """Period labels: 'month_year' gives Jan-2024, 'month' January, 'key' 2024_01."""
    formats = {"month_year": "MMM-yyyy", "month": "MMMM", "key": "yyyy_MM"}
    return F.date_format(_col(c), formats[style])


def previous_month_start(as_of) -> Column:
    """First day of the month before ``as_of`` (January gives December of the year before)."""
    return F.add_months(F.trunc(F.to_date(_col(as_of)), "month"), -1)
