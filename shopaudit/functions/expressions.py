"""Scalar column expressions used by every report.

All are built from Spark's own functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(x: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` places, halves away from zero, and return a double.

    Decimals are rounded exactly.  A double is rounded by its shortest decimal form, so
    38.785 gives 38.79 although its binary value lies just below the half.
    """
    return F.round(col(x), digits).cast("double")


r2 = round_half_away


def safe_div(a: Column | str, b: Column | str) -> Column:
    """``a / b`` as a double; NULL when ``b`` is zero or NULL."""
    a, b = col(a).cast("double"), col(b).cast("double")
    return F.when(b != 0, a / b)


def pct(a: Column | str, b: Column | str) -> Column:
    """``100 * a / b``, computed as ``(a / b) * 100``; NULL when ``b`` is zero or NULL."""
    return safe_div(a, b) * 100.0


def in_window(ts: Column | str, start: dt.date, end: dt.date) -> Column:
    """True when the calendar date of ``ts`` lies in ``[start, end]``; NULL ``ts`` fails.

    Written as a half-open range on the timestamp itself so the predicate reaches the
    Parquet scan as a pushed filter.
    """
    ts = col(ts)
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    return (ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz"))


def on_or_before(ts: Column | str, end: dt.date) -> Column:
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    return col(ts) < F.lit(hi).cast("timestamp_ntz")


def period_label(ts: Column | str) -> Column:
    """``yyyy-MM`` label of a timestamp's month."""
    return F.date_format(col(ts), "yyyy-MM")


def year_text(ts: Column | str) -> Column:
    return F.date_format(col(ts), "yyyy")


def month_text(ts: Column | str) -> Column:
    return F.date_format(col(ts), "MM")


def month_index(year: Column | str, month: Column | str, origin_year: int = 2025) -> Column:
    """Months since January of ``origin_year``; gaps between months keep their distance."""
    return (col(year) - origin_year) * 12 + col(month) - 1


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed days from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", col(start), col(end))


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Difference between the two calendar dates (23:00 to 01:00 next day is 1)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start))).cast("long")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Elapsed hours as a fraction (microsecond precision)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)).cast("double") / 3.6e9


def band(value: Column | str, rules: list[tuple[Column, str]]) -> Column:
    """First label whose condition holds; NULL value gives NULL."""
    value = col(value)
    expr = None
    for cond, label in rules:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(value.isNotNull(), expr)
