"""Reports over a few made-up rows whose answers are written out here."""

from __future__ import annotations

import datetime as dt

import pytest
from dwell.plans import reports
from dwell.sources.tables import SCHEMAS
from dwell.streaming import jobs as sj


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-08-{text}")


def day(n: int) -> dt.date:
    return dt.date(2026, 8, n)


def rows(df) -> set:
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got))
    return set(got)


DONE, FAILED = "DELIVERY_COMPLETE", "DELIVERY_FAILED"


@pytest.fixture(scope="module")
def items(spark):
    late = (4, 8, 2, "SC2", "REGULAR", DONE, at("10 16:00"), at("12 16:30"), None)
    return spark.createDataFrame(
        [
            (1, 7, 1, "GW1", "REGULAR", DONE, at("10 06:00"), at("10 08:00"), None),
            (2, 7, 1, "GW1", "REGULAR", DONE, at("10 06:00"), at("10 08:12:30"), None),
            (3, 8, 1, "SC2", "EXPRESS", FAILED, at("10 06:00"), None, at("10 08:30")),
            late,
            late,
            (5, None, None, "GW1", "REGULAR", DONE, at("10 06:00"), at("10 05:00"), None),
        ],
        SCHEMAS["delivery_items"],
    )


def test_route_day_summary(items):
    assert rows(reports.route_day_summary(items)) == {
        (1, day(10), 2, 3, 2, 1, at("10 08:00"), at("10 08:12:30"), 12),
        (2, day(11), 1, 2, 2, 0, at("12 16:30"), at("12 16:30"), 0),
    }


def test_failure_rate_by_area_hour(items):
    assert rows(reports.failure_rate_by_area_hour(items)) == {
        ("GW", 17, 2, 0, 0.0), ("SC", 17, 1, 1, 1.0), ("SC", 1, 2, 0, 0.0), ("GW", 14, 1, 0, 0.0),
    }


def test_daily_volumes(items):
    assert rows(reports.sector_daily_volume_top(items)) == {
        (day(10), 1, "GW1", 3, 0.75), (day(10), 2, "SC2", 1, 0.25), (day(11), 1, "SC2", 2, 1.0),
    }
    assert rows(reports.sector_daily_volume_top(items, k=1)) == {(day(10), 1, "GW1", 3, 0.75), (day(11), 1, "SC2", 2, 1.0)}
    assert rows(reports.daily_status_counts(items)) == {(day(10), DONE, 3, 3, 1), (day(10), FAILED, 1, 1, 1), (day(11), DONE, 2, 1, 1)}


def test_anomalies_and_copies(items):
    late = reports.late_and_anomalous_completions(items).select("item_id", "lag_minutes", "reason").collect()
    assert sorted(map(tuple, late)) == [(4, 2910, "over_24h"), (4, 2910, "over_24h"), (5, -60, "before_assignment")]
    changed = items.where("item_id = 5").selectExpr("* EXCEPT (driver_id)", "9L AS driver_id")
    assert rows(reports.duplicate_item_report(items.unionByName(changed))) == {(4, 2, True), (5, 2, False)}


def test_weekly_service_drift(spark):
    # 9 August 16:00 UTC is already Monday in local time; no week precedes that of the 24th.
    valid = [("A", at("03 09:00"), 4), ("A", at("04 09:00"), 6), ("A", at("09 16:00"), 6), ("A", at("24 09:00"), 3), ("B", at("11 09:00"), 2)]
    valid = spark.createDataFrame(valid, "area string, completed_at timestamp_ntz, service_minutes long")
    assert rows(reports.weekly_service_drift(valid)) == {
        ("A", day(3), 2, 5.0, None, None), ("A", day(10), 1, 6.0, 5.0, 20.0), ("A", day(24), 1, 3.0, None, None), ("B", day(10), 1, 2.0, None, None),
    }


def test_run_history_reports(spark):
    runs = [("01", (1.0,)), ("02", (1.25,)), ("05", None), ("06", (1.25,))]
    history = spark.createDataFrame(
        [("m", f"202608{d}T120000", at(f"{d} 03:00"), metrics) for d, metrics in runs],
        "model_name string, model_version string, recorded_at timestamp_ntz, metrics struct<test_rmse: double>",
    )
    trend = reports.run_metric_trend(history).select("model_version", "prev_test_rmse", "change_pct", "regressed")
    assert rows(trend) == {
        ("20260801T120000", None, None, None), ("20260802T120000", 1.0, 25.0, True), ("20260806T120000", 1.25, 0.0, False),
    }
    assert rows(reports.missing_run_days(history)) == {("m", day(3), 1), ("m", day(4), 2)}


@pytest.fixture(scope="module")
def log(spark):
    """An item completed in time, the same change redelivered, and a delete that still carries an image."""
    done = (7, 1, "GW1", "REGULAR", DONE, at("10 06:00"), at("10 08:05"), None)
    first = (11, 3, "UPDATE", at("10 08:05"), at("10 10:15"), *done)
    return spark.createDataFrame(
        [
            first,
            first,
            (12, 6, "INSERT", at("10 08:05"), at("10 11:05:01"), *done),
            (13, 3, "DELETE", at("10 09:00"), at("10 12:00"), *done),
        ],
        SCHEMAS["delivery_item_changes"],
    )


def test_lateness_of_changes(log):
    # The window ends 08:15 UTC; two hours later is still in time. A delay of three hours is not late.
    assert rows(sj.completion_rows(log).distinct()) == {(11, "GW", at("10 17:00"), True), (12, "GW", at("10 17:00"), False)}
    lag = sj.lag_rows(log).select("change_id", "lag_seconds", "late").distinct()
    assert rows(lag) == {(11, 7800, False), (12, 10801, True), (13, 10800, False)}
