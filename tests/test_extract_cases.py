"""Extraction rules on hand-built delivery rows (times are UTC; local is UTC+9)."""

from __future__ import annotations

import datetime as dt

from dwell.plans import extract
from dwell.settings import DEFAULT
from dwell.sources.tables import DELIVERY_ITEMS

AS_OF = DEFAULT.with_as_of(dt.datetime(2024, 4, 10, 3, 0, 0))


def T(text):
    return dt.datetime.fromisoformat(text)


def _items(spark, rows):
    return spark.createDataFrame(rows, DELIVERY_ITEMS)


def _route_rows():
    done = ["06:58:00", "07:01:30", "07:02:10", "07:05:00", "07:09:10", "07:09:10", "07:30:09", "14:58:00", "15:03:00", "19:00:00"]
    rows = []
    for i, t in enumerate(done, start=1):
        status = "DELIVERY_FAILED" if i == 4 else "DELIVERY_COMPLETE"
        failed = T(f"2024-01-15 {t}") if i == 4 else None
        rows.append((i, 7, 100, "A1", "REGULAR", status, T("2024-01-15 00:30:00"), T(f"2024-01-15 {t}"), failed))
    return rows


def test_one_route(spark):
    out = extract.service_time_extract(_items(spark, _route_rows()), AS_OF)
    got = sorted((r.item_id, r.weekday, r.hour, r.service_minutes) for r in out.collect())
    assert got == [
        (2, 0, 16, 3),
        (3, 0, 16, 0),
        (5, 0, 16, 7),
        (6, 0, 16, 0),
        (7, 0, 16, 20),
        (8, 0, 23, 447),
        (9, 1, 0, 5),
    ]


def test_volume_band_counts_every_status(spark):
    rows = []
    sizes = {1: 4, 2: 5, 3: 70, 4: 71}
    n = 0
    for driver, size in sizes.items():
        for j in range(size):
            n += 1
            status = "DELIVERY_FAILED" if (driver == 2 and j == 0) else "DELIVERY_COMPLETE"
            rows.append((n, driver, driver * 10, "B2", "REGULAR", status, T("2024-02-01 01:00:00"),
                         T("2024-02-01 08:00:00") + dt.timedelta(minutes=2 * j), None))
    days = extract.driver_day_volume(_items(spark, rows), AS_OF).collect()
    assert {r.driver_id: (r.item_count, r.in_band) for r in days} == {1: (4, False), 2: (5, True), 3: (70, True), 4: (71, False)}
    kept = {r.driver_id for r in extract.lag_input_rows(_items(spark, rows), AS_OF).collect()}
    assert kept == {2, 3}


def test_gap_crosses_driver_handover_and_nulls_drop(spark):
    rows = []
    for i in range(5):
        rows.append((i + 1, 1, 9, "C3", "REGULAR", "DELIVERY_COMPLETE", T("2024-02-02 01:00:00"),
                     T("2024-02-02 08:00:00") + dt.timedelta(minutes=4 * i), None))
    for i in range(5):
        rows.append((i + 6, 2, 9, "C3", "REGULAR", "DELIVERY_COMPLETE", T("2024-02-02 01:00:00"),
                     T("2024-02-02 08:20:00") + dt.timedelta(minutes=4 * i), None))
    # NULL route type and NULL driver never qualify.
    rows.append((11, 2, 9, "C3", None, "DELIVERY_COMPLETE", T("2024-02-02 01:00:00"), T("2024-02-02 08:21:00"), None))
    rows.append((12, None, 9, "C3", "REGULAR", "DELIVERY_COMPLETE", T("2024-02-02 01:00:00"), T("2024-02-02 08:22:00"), None))
    out = extract.service_time_extract(_items(spark, rows), AS_OF).collect()
    got = {r.item_id: r.service_minutes for r in out}
    assert got == {i: 4 for i in range(2, 11)}


def test_null_routes_form_one_route(spark):
    rows = [
        (i + 1, 1, None, "D4", "REGULAR", "DELIVERY_COMPLETE", T("2024-02-03 01:00:00"),
         T("2024-02-03 08:00:00") + dt.timedelta(minutes=3 * i), None)
        for i in range(5)
    ]
    out = extract.previous_completion(extract.lag_input_rows(_items(spark, rows), AS_OF)).collect()
    assert sorted((r.stop_index, r.gap_minutes) for r in out) == [(1, None), (2, 3), (3, 3), (4, 3), (5, 3)]
