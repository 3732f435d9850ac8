"""Extraction, cleaning and the chronological split against DuckDB reference SQL."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, rows_of

from dwell import jobs
from dwell.plans import clean, extract, split


@pytest.fixture(scope="module")
def extracted(spark, root, duck):
    df = jobs.service_time_extract(spark, root)
    duck.execute(f"CREATE OR REPLACE TEMP TABLE extracted AS {extract.SERVICE_TIME_EXTRACT_SQL}")
    return df


def test_extract_matches_reference(extracted, duck):
    assert_same_rows(extracted, duck, "SELECT * FROM extracted")


def test_extract_schema(extracted):
    assert [f.simpleString() for f in extracted.schema.fields] == [
        "item_id:bigint", "area:string", "route_id:bigint", "completed_at:timestamp_ntz",
        "weekday:int", "hour:int", "service_minutes:bigint",
    ]


def test_driver_day_volume(spark, root, duck):
    df = jobs.driver_day_volume(spark, root)
    assert_same_rows(df, duck, extract.DRIVER_DAY_VOLUME_SQL)
    total = df.agg({"item_count": "sum"}).first()[0]
    assert total == duck.execute(
        "SELECT count(*) FROM delivery_items WHERE box_assigned_at >= TIMESTAMP '2026-08-03 03:00:00'"
    ).fetchall()[0][0]


def test_lag_input_rows(spark, root, duck):
    assert_same_rows(jobs.lag_input_rows(spark, root), duck, extract.LAG_INPUT_ROWS_SQL)


def test_previous_completion_indexes_are_gapless(spark, root, duck):
    df = jobs.previous_completion(spark, root)
    want = duck.execute(
        f"SELECT route_id, count(*) FROM ({extract.LAG_INPUT_ROWS_SQL}) GROUP BY 1"
    ).fetchall()
    per_route = {r[0]: r[1] for r in want}
    got = df.groupBy("route_id").agg({"stop_index": "max", "*": "count"}).collect()
    for r in got:
        assert r["max(stop_index)"] == r["count(1)"] == per_route[r["route_id"]]
    first = df.where("stop_index = 1 AND prev_completed_at IS NOT NULL").count()
    assert first == 0


def test_local_calendar_fields(spark, root, duck):
    assert_same_rows(jobs.local_calendar_fields(spark, root), duck, extract.LOCAL_CALENDAR_FIELDS_SQL)


def test_area_from_sector(spark, root, duck):
    df = jobs.area_from_sector(spark, root)
    assert_same_rows(df, duck, extract.AREA_FROM_SECTOR_SQL)
    assert df.where("area rlike '[0-9]'").count() == 0


@pytest.fixture(scope="module")
def cleaned(spark, root, duck, extracted):
    df = clean.clean_training_rows(extracted, jobs.time_blocks(spark, root))
    duck.execute(f"CREATE OR REPLACE TEMP TABLE cleaned AS {clean.CLEAN_TRAINING_ROWS_SQL}")
    return df


def test_clean_training_rows(cleaned, duck):
    assert_same_rows(cleaned, duck, "SELECT * FROM cleaned")
    n = cleaned.count()
    assert sorted(r[0] for r in cleaned.select("position").collect()) == list(range(n))
    assert {r[0] for r in cleaned.select("quartile").distinct().collect()} <= {"Q2", "Q3"}


def test_cleaning_reports(extracted, duck):
    assert_same_rows(clean.cleaning_funnel(extracted), duck, clean.CLEANING_FUNNEL_SQL)
    assert_same_rows(clean.target_quartiles(extracted), duck, clean.TARGET_QUARTILES_SQL)
    assert_same_rows(clean.quartile_labels(extracted), duck, clean.QUARTILE_LABELS_SQL)


def test_clean_exported_gaps(spark, root, duck):
    assert_same_rows(jobs.clean_exported_gaps(spark, root), duck, clean.CLEAN_EXPORTED_GAPS_SQL)
    assert_same_rows(jobs.export_cleaning_funnel(spark, root), duck, clean.EXPORT_CLEANING_FUNNEL_SQL)


def test_split_and_encode(cleaned, duck):
    encoded = split.split_and_encode(cleaned)
    assert_same_rows(split.encoded_columns(encoded), duck, split.SPLIT_AND_ENCODE_SQL)
    duck.execute(f"CREATE OR REPLACE TEMP TABLE encoded AS {split.SPLIT_AND_ENCODE_SQL}")
    assert_same_rows(split.baseline_metrics_by_split(encoded), duck, split.BASELINE_METRICS_SQL)
    levels = rows_of(split.encoding_fallback_levels(encoded).where("split = 'train'").select("level"))
    assert set(k[0] for k in levels) == {"area_block"}


def test_quarantine_covers_rows_dropped_before_trim(spark, root, duck):
    q = jobs.quarantine_bad_export_rows(spark, root)
    assert_same_rows(q, duck, clean.QUARANTINE_EXPORT_ROWS_SQL)
    funnel = {r.stage: r.rows_after for r in jobs.export_cleaning_funnel(spark, root).collect()}
    assert q.count() + funnel["valid_range"] == funnel["input"]
