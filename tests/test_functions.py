"""Calendar, elapsed-time and text expressions on hand-sized rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dwell.functions import (
    area_from_sector,
    elapsed_minutes,
    local_date,
    local_hour,
    local_weekday,
    parse_number,
    parse_timestamp_utc,
    version_string,
    week_start,
)


def ntz(text):
    return F.lit(text).cast("timestamp_ntz")


def test_minutes_are_elapsed_and_truncated(spark):
    # A daylight-saving change in the session zone must not add an hour.
    row = spark.range(1).select(
        elapsed_minutes(ntz("2024-03-10 01:58:00"), ntz("2024-03-10 02:03:00")).alias("dst"),
        elapsed_minutes(ntz("2024-01-15 07:00:00"), ntz("2024-01-15 07:00:59")).alias("s59"),
        elapsed_minutes(ntz("2024-01-15 07:00:00"), ntz("2024-01-15 07:20:59")).alias("m20"),
        elapsed_minutes(ntz("2024-01-15 07:01:01"), ntz("2024-01-15 07:00:00")).alias("neg"),
    ).first()
    assert (row.dst, row.s59, row.m20, row.neg) == (5, 0, 20, -1)


def test_local_fields_at_fixed_offset(spark):
    row = spark.range(1).select(
        local_hour(ntz("2024-01-15 15:30:00")).alias("h"),
        local_weekday(ntz("2024-01-15 15:30:00")).alias("wd"),
        local_date(ntz("2024-01-15 15:30:00")).alias("d"),
        local_weekday(ntz("2024-01-15 06:58:00")).alias("monday"),
        week_start(F.lit("2024-01-21").cast("date")).alias("ws"),
    ).first()
    assert row.h == 0 and row.wd == 1 and row.d == dt.date(2024, 1, 16)
    assert row.monday == 0 and row.ws == dt.date(2024, 1, 15)


def test_version_string_ignores_session_zone(spark):
    row = spark.range(1).select(version_string(ntz("2024-03-09 17:30:00")).alias("v")).first()
    assert row.v == "20240310T023000"


def test_area_removes_only_ascii_digits(spark):
    df = spark.createDataFrame([("A1B22",), ("123",), (None,), (" mp7 ",), ("가온3",)], "s string")
    got = [r[0] for r in df.select(area_from_sector("s")).collect()]
    assert got == ["AB", "", None, " mp ", "가온"]


def test_number_parsing_is_strict(spark):
    vals = ["7", "7.0", " 6 ", "1e1", "20.5", "NaN", "inf", "n/a", "1d", "1f", "-2", "", None, "2.5"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_number("s")).collect()]
    assert got == [7.0, 7.0, 6.0, 10.0, 20.5, None, None, None, None, None, -2.0, None, None, 2.5]


def test_timestamp_parsing_converts_offsets(spark):
    vals = [
        "2024-01-15 07:00:00",
        "2024-01-15T07:00:00",
        "2024-01-15 07:00:00.123456",
        "2024-01-15 07:00:00+09:00",
        "2024-01-15T07:00:00.5-01:30",
        "2024-02-30 07:00:00",
        "bad",
        "",
        None,
    ]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_timestamp_utc("s")).collect()]
    assert got == [
        dt.datetime(2024, 1, 15, 7),
        dt.datetime(2024, 1, 15, 7),
        dt.datetime(2024, 1, 15, 7, 0, 0, 123456),
        dt.datetime(2024, 1, 14, 22),
        dt.datetime(2024, 1, 15, 8, 30, 0, 500000),
        None,
        None,
        None,
        None,
    ]


def test_tabs_and_line_breaks_around_values_are_stripped(spark):
    from dwell.functions.text import parse_number, parse_timestamp_utc

    row = spark.createDataFrame([("\t7\r\n", "\n2026-08-01 10:00:00\t")], "n string, t string").select(parse_number("n"), parse_timestamp_utc("t")).first()
    assert row[0] == 7.0 and str(row[1]) == "2026-08-01 10:00:00"
