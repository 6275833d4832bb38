"""Time spans on zone-less timestamps.

Subtracting two ``timestamp_ntz`` values gives an exact day-time interval, so whole
24-hour periods and whole hours come out of the interval's fields, truncated toward
zero, with no time zone or clock change involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_days(start, end) -> Column:
    """Whole 24-hour periods from start to end, cut toward zero (bigint)."""
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("bigint")


def whole_hours(start, end) -> Column:
    """Whole hours from start to end, cut toward zero (bigint)."""
    span = _col(end) - _col(start)
    return (
        F.extract(F.lit("DAY"), span).cast("bigint") * 24
        + F.extract(F.lit("HOUR"), span).cast("bigint")
    )


def whole_seconds(start, end) -> Column:
    """Whole seconds from start to end, cut toward zero (bigint)."""
    span = _col(end) - _col(start)
    return (
        F.extract(F.lit("DAY"), span).cast("bigint") * 86400
        + F.extract(F.lit("HOUR"), span).cast("bigint") * 3600
        + F.extract(F.lit("MINUTE"), span).cast("bigint") * 60
        + F.extract(F.lit("SECOND"), span).cast("bigint")
    )


def month_start(ts) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


def as_midnight(d) -> Column:
    """A date as the zone-less timestamp of its 00:00."""
    return _col(d).cast("timestamp_ntz")


def whole_months(start_month, end_month) -> Column:
    """Whole calendar months between two month-start dates (int)."""
    s, e = _col(start_month), _col(end_month)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")
