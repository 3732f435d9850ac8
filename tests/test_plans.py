"""Physical-plan checks: pushed filters, no Python UDFs, no single-task fact windows."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from dwell import jobs


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_extraction_plan(spark, root):
    plan = _plan(jobs.service_time_extract(spark, root))
    assert "PushedFilters: [IsNotNull(delivery_completed_at)" in plan
    assert "GreaterThanOrEqual(delivery_completed_at,2026-08-03T03:00)" in plan
    assert "SinglePartition" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # Without a hot route, stops are ordered in one window and only the driver-days are joined.
    assert len(re.findall(r"^.* Window \(", plan, re.M)) == 1 and len(re.findall(r"^.* \w+Join LeftSemi \(", plan, re.M)) == len(re.findall(r"^.* \w+Join \w+ \(", plan, re.M))


def test_reports_prune_columns(spark, root):
    plan = _plan(jobs.failure_rate_by_area_hour(spark, root))
    assert "ReadSchema: struct<sector_code:string,status:string,box_assigned_at:timestamp_ntz" in plan
    assert "GreaterThanOrEqual(box_assigned_at,2026-08-03T03:00)" in plan


def test_stored_items_are_merged_and_written_in_one_shuffle(spark, root, tmp_path):
    from dwell.streaming.items import ItemTable
    from dwell.streaming.keyed_table import PART

    table = ItemTable(spark, str(tmp_path), jobs.items(spark, root))
    table.apply(jobs.changes(spark, root).limit(0), 0)
    merged = table.merged(table.table.read(), jobs.changes(spark, root))
    assert _plan(merged, mode="simple").count("Exchange ") == 1
    # A task holds whole parts, and a part lies in one bucket: no other shuffle is needed to write them.
    places = merged.select(PART, F.spark_partition_id(), table.table.bucket()).distinct().collect()
    assert len(places) == len({r[0] for r in places}) == len({r[1] for r in places})


def test_encoding_leaves_rows_where_they_are(spark, root):
    from dwell.operators.encoding import attach_means, mean_lookups

    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        rows = jobs.clean_training_rows(spark, root).checkpoint()
        plan = _plan(attach_means(rows, mean_lookups(rows)), mode="simple")
    finally:
        spark.conf.set(key, before)
    assert "Exchange hashpartitioning" not in plan and "Expand" not in plan


def test_reports_read_items_as_often_as_extraction(spark, root):
    # What a report reads is stored when it is called, so its own plan reads no items.
    for report in (jobs.cleaning_funnel, jobs.quartile_labels, jobs.dataset_summary):
        assert "delivery_items" not in _plan(report(spark, root))


def test_steps_after_cleaning_read_only_the_columns_they_use(spark, root):
    positions = jobs.split_and_encode(spark, root).select("position")
    assert "ReadSchema: struct<area:string,time_block:string,position:bigint>" in _plan(positions)
