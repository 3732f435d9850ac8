"""Column expressions: local calendar fields, elapsed time, area codes and text parsing.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from dwell.functions.calendar import (
    elapsed_minutes,
    elapsed_seconds,
    epoch_hours,
    epoch_minutes,
    local_date,
    local_hour,
    local_time,
    local_weekday,
    ntz_literal,
    version_string,
    week_start,
)
from dwell.functions.text import area_from_sector, parse_number, parse_timestamp_utc

__all__ = [
    "area_from_sector",
    "elapsed_minutes",
    "elapsed_seconds",
    "epoch_hours",
    "epoch_minutes",
    "local_date",
    "local_hour",
    "local_time",
    "local_weekday",
    "ntz_literal",
    "parse_number",
    "parse_timestamp_utc",
    "version_string",
    "week_start",
]
