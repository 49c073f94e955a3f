"""Epoch-millisecond conversion and calendar parts.

Event times are epoch milliseconds.  They become ``TIMESTAMP_NTZ`` values holding UTC by
adding the count to the NTZ epoch, which involves no time zone at all: the result is the
same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(c) -> Column:
    """UTC timestamp of an epoch-millisecond count, milliseconds kept."""
    return F.timestamp_add("MILLISECOND", _col(c), F.expr(_EPOCH))


def epoch_ms_to_whole_second(c) -> Column:
    """UTC timestamp of ``floor(ms / 1000)`` seconds: the millisecond part is dropped."""
    return F.timestamp_add("SECOND", F.floor(_col(c) / 1000), F.expr(_EPOCH))


def utc_date(c) -> Column:
    """UTC calendar date of an epoch-millisecond count."""
    return F.to_date(epoch_ms_to_timestamp(c))


def weekday(ts, convention: str = "mon0") -> Column:
    """Day of the week under one of the three numberings in use.

    ``mon0``: Monday 0 .. Sunday 6; ``sun0``: Sunday 0 .. Saturday 6;
    ``sun1``: Sunday 1 .. Saturday 7.
    """
    ts = _col(ts)
    if convention == "mon0":
        return F.weekday(ts)
    if convention == "sun0":
        return F.dayofweek(ts) - 1
    if convention == "sun1":
        return F.dayofweek(ts)
    raise ValueError(f"unknown weekday convention {convention!r}")


def calendar_parts(ts, convention: str = "mon0", weekday_name: str = "weekday") -> list[Column]:
    """Hour, day of month, ISO-8601 week, month, calendar year and weekday of ``ts``.

    The ISO week belongs to the year holding its Thursday, but ``year`` stays the calendar
    year, so 2018-12-31 is week 1 of year 2018.
    """
    ts = _col(ts)
    return [
        F.hour(ts).alias("hour"),
        F.dayofmonth(ts).alias("day"),
        F.weekofyear(ts).alias("week"),
        F.month(ts).alias("month"),
        F.year(ts).alias("year"),
        weekday(ts, convention).alias(weekday_name),
    ]
