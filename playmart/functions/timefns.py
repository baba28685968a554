"""Epoch-millisecond arithmetic on zone-less timestamps.

Log times are UTC epoch milliseconds. Everything here yields ``timestamp_ntz`` or ``date``
by integer arithmetic, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
MS_PER_WEEK = 7 * MS_PER_DAY
# 1970-01-01 was a Thursday; Monday-start weeks begin 3 days earlier.
MONDAY_EPOCH_SHIFT_MS = 3 * MS_PER_DAY


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def floor_to(ms: Column | str, unit_ms: int) -> Column:
    """Epoch milliseconds floored to a multiple of ``unit_ms`` (also for negative values)."""
    m = _c(ms)
    return m - F.pmod(m, F.lit(unit_ms))


def millis_to_ntz(ms: Column | str) -> Column:
    """Epoch milliseconds as a zone-less timestamp with millisecond precision."""
    return F.timestamp_add("MILLISECOND", _c(ms), epoch())


def millis_to_second(ms: Column | str) -> Column:
    """Epoch milliseconds cut down to the whole second, as a zone-less timestamp."""
    return F.timestamp_add("MILLISECOND", floor_to(ms, MS_PER_SECOND), epoch())


def millis_to_hour(ms: Column | str) -> Column:
    return F.timestamp_add("MILLISECOND", floor_to(ms, MS_PER_HOUR), epoch())


def millis_to_date(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date((floor_to(ms, MS_PER_DAY) / MS_PER_DAY).cast("int"))


def file_day(path: Column | str) -> Column:
    """The ``YYYY-MM-DD`` day in a log file name, as a date (NULL when absent)."""
    day = F.regexp_extract(F.substring_index(_c(path), "/", -1), r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(day != "", F.to_date(day))


def calendar_parts(start_time: Column | str) -> dict[str, Column]:
    """The time dimension's parts: hour, day of month, ISO week, month, year, day name."""
    t = _c(start_time)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
        "weekday": F.date_format(t, "EEEE"),
    }


def week_monday(d: Column | str) -> Column:
    """Monday of the ISO week holding date ``d``."""
    day = _c(d)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)
