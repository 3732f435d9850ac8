"""Cleaning, split, encoding and metric rules on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dwell.operators.encoding import attach_means, mean_lookups
from dwell.operators.quantiles import quartile_thresholds
from dwell.plans import clean, split
from dwell.plans.split import EmptySplitError, split_bounds

EXTRACT = "item_id long, area string, route_id long, completed_at timestamp_ntz, weekday int, hour int, service_minutes long"


@pytest.fixture(scope="module")
def blocks(spark):
    hours = [16, 17, 18, 19, 20, 21, 22, 23, 0, 1, 2, 3]
    return spark.createDataFrame([(h, f"block-{h:02d}", i + 1) for i, h in enumerate(hours)], "hour int, block_label string, block_order int")


def _extract(spark, ys, hour=16):
    base = dt.datetime(2024, 1, 15, 7, 0)
    rows = [(i, "A", 1, base + dt.timedelta(minutes=i), 0, hour, y) for i, y in enumerate(ys)]
    return spark.createDataFrame(rows, EXTRACT)


@pytest.mark.parametrize(
    "ys,quartiles,kept",
    [
        ([1, 2, 3, 10], (1.75, 2.5, 4.75), [2, 3]),
        ([2, 2, 2, 3, 3, 3, 3, 9], (2.0, 3.0, 3.0), [3, 3, 3, 3]),
        ([5, 5, 5, 5], (5.0, 5.0, 5.0), []),
    ],
)
def test_interquartile_trim(spark, blocks, ys, quartiles, kept):
    df = _extract(spark, ys)
    q = quartile_thresholds(df, "service_minutes").first()
    assert (q.q1, q.q2, q.q3) == quartiles
    out = clean.clean_training_rows(df, blocks)
    assert sorted(r.service_minutes for r in out.collect()) == kept


def test_trim_labels_and_positions(spark, blocks):
    out = clean.clean_training_rows(_extract(spark, [2, 2, 2, 3, 3, 3, 3, 9]), blocks).collect()
    assert {r.quartile for r in out} == {"Q2"}
    assert sorted(r.position for r in out) == [0, 1, 2, 3]
    assert {r.time_block for r in out} == {"block-16"}


def test_empty_input_and_missing_columns_fail(spark, blocks):
    with pytest.raises(ValueError, match="no service gaps"):
        clean.clean_training_rows(spark.createDataFrame([], EXTRACT), blocks)
    with pytest.raises(ValueError, match="hour"):
        clean.clean_training_rows(_extract(spark, [1, 2, 3]).drop("hour"), blocks)


def test_input_contract_report_names_absent_columns(spark):
    df = _extract(spark, [1, 2, 3]).drop("hour").withColumn("area", F.lit(None).cast("string"))
    got = {r.column_name: (r.present, r.rows, r.non_null_rows) for r in clean.input_contract_report(df).collect()}
    assert got["hour"] == (False, 3, None)
    assert got["area"] == (True, 3, 0)
    assert got["service_minutes"] == (True, 3, 3)


def test_text_values_parse_like_the_export(spark, blocks):
    # Made-up dirty text rows: a bad time, 'n/a' target, weekday '9', hour '12', weekday '2.5'.
    rows = [
        (1, "A", 1, "2024-01-15 07:00:00", "0", "16", "4"),
        (2, "A", 1, "bad", "0", "16", "4"),
        (3, "A", 1, "2024-01-15 07:02:00", "0", "16", "n/a"),
        (4, "A", 1, "2024-01-15 07:03:00", "9", "16", "4"),
        (5, "A", 1, "2024-01-15 07:04:00", "0", "12", "4"),
        (6, "A", 1, "2024-01-15 07:05:00", "2.5", "16.0", "5"),
        (7, "A", 1, "2024-01-15 07:06:00", "0", "16.5", "5"),
        (8, "A", 1, "2024-01-15T07:07:00+09:00", "0", "16", "6"),
    ]
    df = spark.createDataFrame(rows, "item_id long, area string, route_id long, completed_at string, weekday string, hour string, service_minutes string")
    funnel = {r.stage: r.rows_after for r in clean.cleaning_funnel(df).collect()}
    assert funnel == {"input": 8, "drop_missing": 7, "valid_range": 3, "quartile_trim": 1}
    valid = clean._stage_flags(clean.standardize_extract(df), clean.DEFAULT).where("_in_range")
    got = sorted((r.item_id, r._wd) for r in valid.collect())
    assert got == [(1, 0.0), (6, 2.5), (8, 0.0)]


@pytest.mark.parametrize("n,sizes", [(4, (2, 1, 1)), (10, (7, 1, 2)), (90, (62, 10, 18)), (100, (70, 10, 20))])
def test_split_sizes_use_binary_floats(n, sizes):
    train_end, valid_end = split_bounds(n)
    assert (train_end, valid_end - train_end, n - valid_end) == sizes


@pytest.mark.parametrize("n", [0, 1, 2, 3, 6])
def test_split_raises_on_empty_part(n):
    with pytest.raises(EmptySplitError):
        split_bounds(n)


def test_hierarchical_fallback(spark):
    train = spark.createDataFrame(
        [("A", "b16", 2), ("A", "b16", 4), ("A", "b17", 6), ("B", "b17", 8)], "area string, time_block string, service_minutes long"
    )
    lookups = mean_lookups(train)
    rows = spark.createDataFrame(
        [("A", "b16"), ("B", "b16"), ("C", "b17"), ("C", "b18"), (None, "b16")], "area string, time_block string"
    )
    got = {(r.area, r.time_block): (r.encoded_mean, r.level) for r in attach_means(rows, lookups).collect()}
    assert got[("A", "b16")] == (3.0, "area_block")
    assert got[("B", "b16")] == (8.0, "area")
    assert got[("C", "b17")] == (7.0, "block")
    assert got[("C", "b18")] == (5.0, "global")
    assert got[(None, "b16")] == (3.0, "block")
    levels = {r.level: r.rows for r in lookups.collect() if r.level in ("global",)}
    assert levels == {"global": 4}


def test_split_and_encode_uses_train_means_only(spark, blocks):
    ys = [3, 4, 5, 6, 7, 4, 5, 6, 5, 4]
    base = dt.datetime(2024, 1, 15, 7, 0)
    rows = [(i, "A" if i % 2 else "B", 1, base + dt.timedelta(minutes=i), 0, 16, y, "Q2", "block-16", i) for i, y in enumerate(ys)]
    cleaned = spark.createDataFrame(rows, EXTRACT + ", quartile string, time_block string, position long")
    encoded = split.split_and_encode(cleaned).collect()
    assert [r.split for r in sorted(encoded, key=lambda r: r.position)] == ["train"] * 7 + ["valid"] + ["test"] * 2
    train_a = [y for i, y in enumerate(ys[:7]) if i % 2]
    for r in encoded:
        if r.area == "A":
            assert r.encoded_mean == sum(train_a) / len(train_a)
