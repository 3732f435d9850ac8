"""Text expressions: area codes and strict parsing of text-typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# A time: date, space or T, time, optional fraction of up to 6 digits, optional offset.
TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)"
    r"(([+-])([0-9]{2}):([0-9]{2}))?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def area_from_sector(sector: Column | str) -> Column:
    """Area of a sector code: every ASCII digit removed, nothing else changed."""
    return F.regexp_replace(_col(sector), "[0-9]", "")


def _stripped(text: Column | str) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def parse_number(text: Column | str) -> Column:
    """Double from trimmed text, or NULL unless it is a plain decimal number.

    ``NaN``, ``inf``, ``1d``, ``1f`` and empty text are missing, where a bare cast
    would accept some of them.
    """
    t = _stripped(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_timestamp_utc(text: Column | str) -> Column:
    """UTC ``timestamp_ntz`` from trimmed text, converting an explicit offset to UTC.

    Anything that does not match the pattern, impossible dates included, is NULL.
    """
    t = _stripped(text)
    ok = t.rlike(TIMESTAMP_PATTERN)
    wall = F.concat_ws(
        " ",
        F.regexp_extract(t, TIMESTAMP_PATTERN, 1),
        F.regexp_extract(t, TIMESTAMP_PATTERN, 2),
    ).try_cast("timestamp_ntz")
    sign = F.when(F.regexp_extract(t, TIMESTAMP_PATTERN, 5) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.coalesce(
        sign
        * (
            F.regexp_extract(t, TIMESTAMP_PATTERN, 6).try_cast("int") * 60
            + F.regexp_extract(t, TIMESTAMP_PATTERN, 7).try_cast("int")
        ),
        F.lit(0),
    )
    return F.when(ok, wall - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes))
