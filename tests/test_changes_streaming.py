"""Change-log merge laws and streaming restarts against the batch answers."""

from __future__ import annotations

import os
import tempfile

import pytest
from conftest import assert_same_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from dwell import jobs
from dwell.sources import read_table
from dwell.sources.tables import SCHEMAS
from dwell.streaming import jobs as sj
from dwell.streaming.runner import run_to_sink


def _arrival_files(spark, root, parts):
    """The change log cut into Parquet files in arrival order, as a feed would land."""
    folder = tempfile.mkdtemp(prefix="dwell-feed-")
    log = read_table(spark, root, "delivery_item_changes")
    ranked = log.withColumn("_b", F.ntile(parts).over(Window.orderBy("ingested_at", "change_id")))
    paths = []
    for b in range(1, parts + 1):
        p = os.path.join(folder, f"part-{b:03d}")
        ranked.where(F.col("_b") == b).drop("_b").write.parquet(p)
        paths.append(p)
    return folder, paths


def test_stream_reports_match_reference(spark, root, duck):
    assert_same_rows(jobs.stream_completions_per_area_15min(spark, root), duck, sj.COMPLETIONS_PER_AREA_15MIN_SQL)
    assert_same_rows(jobs.stream_ingest_lag_monitor(spark, root), duck, sj.INGEST_LAG_MONITOR_SQL)


def test_sink_commits_each_batch_once(spark, root):
    work = tempfile.mkdtemp(prefix="dwell-sink-")
    stream = spark.readStream.schema(SCHEMAS["run_history"]).option("pathGlobFilter", "run_history.parquet").parquet(root)
    run_to_sink(stream, f"{work}/data", f"{work}/_checkpoint")
    run_to_sink(stream, f"{work}/data", f"{work}/_checkpoint")
    assert spark.read.parquet(f"{work}/data").count() == read_table(spark, root, "run_history").count()
