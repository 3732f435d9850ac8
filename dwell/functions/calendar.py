"""Calendar fields at a fixed UTC offset, independent of the session time zone.

Timestamps are ``timestamp_ntz`` holding UTC. Shifting by a fixed offset is plain
interval arithmetic on zone-less values, so neither the session time zone nor daylight
saving time can move a result. (``date_format``, ``timestampdiff`` and casts to the
zoned ``timestamp`` type would go through the session zone, and are avoided.)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal.

    ``F.lit(datetime)`` would build a zoned literal that the session time zone shifts;
    casting ISO text to ``timestamp_ntz`` involves no zone at all.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(ts: Column | str, offset_hours: int = 9) -> Column:
    """UTC wall time shifted to the fixed local offset."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(offset_hours))


def local_date(ts: Column | str, offset_hours: int = 9) -> Column:
    """Local calendar date of a UTC time."""
    return local_time(ts, offset_hours).cast("date")


def local_weekday(ts: Column | str, offset_hours: int = 9) -> Column:
    """Local weekday, Monday 0 to Sunday 6."""
    return F.weekday(local_time(ts, offset_hours))


def local_hour(ts: Column | str, offset_hours: int = 9) -> Column:
    """Local hour of day, 0 to 23."""
    return F.hour(local_time(ts, offset_hours))


def _interval_div(delta: Column, unit: str) -> Column:
    return F.call_function("div", delta, F.expr(f"INTERVAL '1' {unit}"))


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from start to end, truncated toward zero (59 s is 0, -61 s is -1)."""
    return _interval_div(_col(end) - _col(start), "MINUTE")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    return _interval_div(_col(end) - _col(start), "SECOND")


def epoch_minutes(ts: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a zone-less time (non-decreasing in time)."""
    return _interval_div(_col(ts) - _epoch(), "MINUTE")


def epoch_hours(ts: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 of a zone-less time (non-decreasing in time)."""
    return _interval_div(_col(ts) - _epoch(), "HOUR")


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(_col(day), F.weekday(_col(day)))


def version_string(ts: Column | str, offset_hours: int = 9) -> Column:
    """``YYYYMMDDTHHMMSS`` wall time at the fixed offset (a run's model version)."""
    text = F.substring(local_time(ts, offset_hours).cast("string"), 1, 19)
    # The space becomes "T"; dashes and colons have no counterpart and are dropped.
    return F.translate(text, " -:", "T")
