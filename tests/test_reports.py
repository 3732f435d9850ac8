"""Reports against DuckDB reference SQL, and approximate reports against exact answers."""

from __future__ import annotations

import math

import pytest
from conftest import assert_same_rows

from dwell import jobs
from dwell.plans import clean, extract, reports


@pytest.fixture(scope="module")
def valid_view(duck):
    duck.execute(
        f"CREATE OR REPLACE TEMP TABLE valid AS WITH extracted AS ({extract.SERVICE_TIME_EXTRACT_SQL}) {clean.RANGE_VALID_SQL}"
    )
    return "valid"


@pytest.mark.parametrize(
    "name,sql",
    [
        ("route_day_summary", reports.ROUTE_DAY_SUMMARY_SQL),
        ("failure_rate_by_area_hour", reports.FAILURE_RATE_BY_AREA_HOUR_SQL),
        ("sector_daily_volume_top", reports.SECTOR_DAILY_VOLUME_TOP_SQL),
        ("daily_status_counts", reports.DAILY_STATUS_COUNTS_SQL),
        ("late_and_anomalous_completions", reports.LATE_AND_ANOMALOUS_COMPLETIONS_SQL),
        ("duplicate_item_report", reports.DUPLICATE_ITEM_REPORT_SQL),
        ("run_metric_trend", reports.RUN_METRIC_TREND_SQL),
        ("missing_run_days", reports.MISSING_RUN_DAYS_SQL),
        ("latest_run_per_model", reports.LATEST_RUN_PER_MODEL_SQL),
    ],
)
def test_report_matches_reference(spark, root, duck, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, root), duck, sql)


def test_valid_row_reports(spark, root, duck, valid_view):
    assert_same_rows(jobs.area_hour_service_profile(spark, root), duck, reports.AREA_HOUR_SERVICE_PROFILE_SQL)
    assert_same_rows(jobs.weekly_service_drift(spark, root), duck, reports.WEEKLY_SERVICE_DRIFT_SQL)


def test_item_quality_checks_cover_every_check(spark, root, duck):
    got = {r.check: r.rows for r in jobs.item_quality_checks(spark, root).collect()}
    assert len(got) == 19
    n, ids = duck.execute("SELECT count(*), count(DISTINCT item_id) FROM delivery_items").fetchall()[0]
    assert got["repeated_row"] == n - ids
    assert got["null_sector_code"] == duck.execute("SELECT count(*) FROM delivery_items WHERE sector_code IS NULL").fetchall()[0][0]
    assert got["completed_and_failed"] == duck.execute(
        "SELECT count(*) FROM delivery_items WHERE delivery_completed_at IS NOT NULL AND delivery_failed_at IS NOT NULL"
    ).fetchall()[0][0]


def test_driver_stats_ranks(spark, root):
    rows = jobs.driver_service_time_stats(spark, root).collect()
    by_mean = sorted({r.mean_minutes for r in rows})
    for r in rows:
        assert r.speed_rank == by_mean.index(r.mean_minutes) + 1


def test_approx_quantiles_within_rank_bound(spark, root, duck, valid_view):
    got = {r.area: r for r in jobs.approx_service_quantiles(spark, root).collect()}
    values = {}
    for area, y in duck.execute("SELECT area, service_minutes FROM valid").fetchall():
        values.setdefault(area, []).append(y)
    for area, ys in values.items():
        ys.sort()
        n = len(ys)
        r = got[area]
        assert r.rows == n
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, y in enumerate(ys) if y == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_approx_distinct_drivers_within_5pct(spark, root, duck):
    exact = {
        (a, d): (i, k)
        for a, d, i, k in duck.execute(
            "SELECT regexp_replace(sector_code, '[0-9]', '', 'g'), CAST(box_assigned_at + INTERVAL 9 HOUR AS DATE), "
            "count(*), count(DISTINCT driver_id) FROM delivery_items "
            "WHERE box_assigned_at IS NOT NULL AND driver_id IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    }
    got = jobs.approx_distinct_drivers_per_area_day(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        items, drivers = exact[(r.area, r.work_date)]
        assert r.items == items and abs(r.drivers - drivers) <= 0.05 * drivers


def test_heavy_sectors_bounds(spark, root, duck):
    n = duck.execute("SELECT count(*) FROM delivery_items").fetchall()[0][0]
    exact = dict(duck.execute("SELECT sector_code, count(*) FROM delivery_items WHERE sector_code IS NOT NULL GROUP BY 1").fetchall())
    got = {r.sector_code: r for r in jobs.approx_heavy_sectors(spark, root).collect()}
    for code, c in exact.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.009 * n:
            assert code not in got
    for code, r in got.items():
        assert abs(r.items_estimate - exact[code]) <= 0.001 * n
    assert 0.08 <= got["GW7"].share_estimate <= 0.13


def test_route_gap_outliers(spark, root, duck):
    duck.execute(f"CREATE OR REPLACE TEMP TABLE extracted AS {extract.SERVICE_TIME_EXTRACT_SQL}")
    assert_same_rows(jobs.route_gap_outliers(spark, root), duck, reports.ROUTE_GAP_OUTLIERS_SQL)


def test_route_gap_outliers_hand_rows(spark):
    # Made-up gaps: route 1 has one long gap; NULL routes form one route.
    rows = [(1, i, 4) for i in range(6)] + [(1, 6, 40)] + [(None, 10 + i, 2) for i in range(5)] + [(None, 20, 7)]
    df = spark.createDataFrame(
        [(r, i, None, m) for r, i, m in rows], "route_id long, item_id long, completed_at timestamp_ntz, service_minutes long"
    )
    got = {(r.route_id, r.item_id, r.ratio) for r in reports.route_gap_outliers(df).collect()}
    assert got == {(None, 20, 3.5), (1, 6, 10.0)}
