"""Route forecasts, gap comparisons, runs on consecutive days and accuracy after publishing."""

from __future__ import annotations

import dataclasses
import datetime as dt
import random

import pytest
from conftest import assert_same_rows, data_dir, rows_of
from pyspark.sql import functions as F

from dwell import jobs
from dwell.operators.sequence import running_sum
from dwell.plans import compare, extract, forecast, publish
from dwell.settings import DEFAULT
from dwell.workspace import new_folder

QUICK = dataclasses.replace(DEFAULT, max_rounds=4, rounds_per_check=4)
NOON = dt.datetime(2026, 11, 1, 12)
STOPS = "request_id long, route_id long, stop_seq int, eta_at timestamp_ntz, predicted_minutes double"


def test_arrivals_add_up_from_the_first_planned_stop(spark):
    late = NOON + dt.timedelta(minutes=3)
    rows = [
        (1, 7, 1, None, 5.0), (2, 7, 2, NOON, 9.0), (4, 7, 3, None, 2.5), (3, 7, 3, late, 1.25), (5, 7, 5000, late, 4.0),
        (6, 8, 1, None, 3.0), (7, 8, 2, None, 3.0), (8, 9, 4, NOON, 1.0),
    ]
    got = {r.request_id: tuple(r)[5:] for r in forecast.route_arrivals(spark.createDataFrame(rows, STOPS)).collect()}
    nothing = (None, None, None)
    assert got == {
        1: nothing, 2: (0.0, NOON, 0.0), 3: (1.25, NOON + dt.timedelta(minutes=1.25), -1.75), 4: (3.75, NOON + dt.timedelta(minutes=3.75), None), 5: (7.75, NOON + dt.timedelta(minutes=7.75), 4.75),
        6: nothing, 7: nothing, 8: (0.0, NOON, 0.0),
    }


def test_running_sum_of_a_hot_key(spark):
    pick = random.Random(4)
    rows = [(i, None if i % 3 else i % 5, pick.randint(0, 90), float(pick.randint(0, 9))) for i in range(600)]
    got = running_sum(spark.createDataFrame(rows, "id long, k long, t int, v double"), ["k"], ["t", "id"], "v", F.floor(F.col("t") / 7), "total")
    want, totals = {}, {}
    for i, k, t, v in sorted(rows, key=lambda r: (r[2], r[0])):
        want[i] = totals[k] = totals.get(k, 0) + v
    assert {r.id: r.total for r in got.collect()} == want


def test_gap_changes_match_reference_and_counts(spark, root, duck):
    found = jobs.explain_gap_changes(spark, root)
    assert_same_rows(found, duck, compare.EXPLAIN_GAP_CHANGES_SQL)
    n = {r.change: r["count"] for r in found.groupBy("change").count().collect()}
    old = extract.service_time_extract(jobs.items(spark, root).dropDuplicates()).count()
    assert old + n["added"] - n["removed"] == jobs.service_time_extract_current(spark, root).count()
    assert {r.cause for r in found.select("cause").distinct().collect()} == {"inserted", "deleted", "corrected", "expired", "context"}


def test_runs_of_consecutive_days_share_one_history(spark):
    root, storage = data_dir("sf0.001"), new_folder(spark, "daily-runs-test")
    first = jobs.consecutive_daily_runs(spark, root, storage, jobs.THREE_DAYS[:2], QUICK)
    before = rows_of(first.drop("is_latest"))
    runs = jobs.consecutive_daily_runs(spark, root, storage, jobs.THREE_DAYS[2:], QUICK).orderBy("model_version").collect()
    versions = ["20261101T120000", "20261102T120000", "20261103T120000"]
    assert [(r.model_version, r.previous_version, r.is_latest) for r in runs] == list(zip(versions, [None, *versions], [False, False, True]))
    with pytest.raises(publish.VersionExistsError):
        jobs.consecutive_daily_runs(spark, root, storage, jobs.THREE_DAYS[1:2], QUICK)
    again = jobs.consecutive_daily_runs(spark, root, storage, (), QUICK)
    assert again.count() == 3 and not before - rows_of(again.drop("is_latest"))
    assert len({r.raw_rows for r in runs}) > 1


def test_live_accuracy_uses_the_published_model(spark):
    root = data_dir("sf0.001")
    rows = jobs.live_accuracy_after_publish(spark, root, QUICK).collect()
    gaps = jobs.service_time_extract_current(spark, root).where(
        "completed_at >= '2026-11-01 03:00:00' AND completed_at < '2026-11-03 03:00:00' AND area IS NOT NULL AND service_minutes BETWEEN 1 AND 20"
    )
    assert sum(r.rows for r in rows) == gaps.count() > 0
    assert all(r.model_mae <= r.model_rmse and abs(r.bias) <= r.model_mae and r.under_10 <= r.under_30 for r in rows)
