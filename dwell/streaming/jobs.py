"""Streaming jobs: completions per 15 minutes, ingest lag, latest run, and all jobs of the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwell.functions import area_from_sector, elapsed_seconds, local_time
from dwell.settings import Settings
from dwell.sources.history import latest_run_per_model
from dwell.sources.tables import RUN_HISTORY
from dwell.streaming.gaps import stream_service_gaps
from dwell.streaming.items import ItemTable, stream_items
from dwell.streaming.runner import committed, run_to_sink


def _paths(root: str) -> tuple[str, str]:
    return f"{root}/data", f"{root}/_checkpoint"


# --- completions per area and 15-minute local window ------------------------------------


COMPLETION_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("area", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("on_time", T.BooleanType()),
    ]
)


def completion_rows(change_stream: DataFrame, allowed_lateness_minutes: int = 120, offset_hours: int = 9) -> DataFrame:
    """Completions with their local 15-minute window and whether they arrived in time.

    A completion is on time when it is ingested no later than its window's end (in UTC)
    plus the allowed lateness.
    """
    done = change_stream.where(
        F.col("op").isin("INSERT", "UPDATE")
        & (F.col("status") == "DELIVERY_COMPLETE")
        & F.col("delivery_completed_at").isNotNull()
    )
    w = F.window(local_time("delivery_completed_at", offset_hours), "15 minutes")
    rows = done.select("change_id", area_from_sector("sector_code").alias("area"), w.alias("_w"), "ingested_at")
    deadline = F.col("_w.end") - F.make_dt_interval(F.lit(0), F.lit(offset_hours)) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(allowed_lateness_minutes)
    )
    return rows.select(
        "change_id", "area", F.col("_w.start").alias("window_start"), (F.col("ingested_at") <= deadline).alias("on_time")
    )


def stream_completions(change_stream: DataFrame, root: str) -> None:
    data, cp = _paths(root)
    run_to_sink(completion_rows(change_stream), data, cp)


def completions_per_area_15min(spark: SparkSession, root: str) -> DataFrame:
    """On-time and late completions per (area, window_start); copies count once."""
    data, _ = _paths(root)
    rows = committed(spark, data, COMPLETION_SCHEMA).dropDuplicates(["change_id"])
    return rows.groupBy("area", "window_start").agg(
        F.count_if("on_time").alias("completions"), F.count_if(~F.col("on_time")).alias("late_dropped")
    )


# --- ingest lag -------------------------------------------------------------------------


LAG_SCHEMA = T.StructType(
    [
        T.StructField("ingest_hour", T.TimestampNTZType()),
        T.StructField("change_id", T.LongType()),
        T.StructField("lag_seconds", T.LongType()),
        T.StructField("late", T.BooleanType()),
    ]
)


def lag_rows(change_stream: DataFrame, late_hours: int = 3) -> DataFrame:
    """Per stored change row: ingest hour (UTC), change id, whole seconds of delay, and
    whether the exact delay exceeds ``late_hours``."""
    hour = F.window("ingested_at", "1 hour").start
    delay = F.col("ingested_at") - F.col("changed_at")
    return change_stream.select(
        hour.alias("ingest_hour"),
        "change_id",
        elapsed_seconds("changed_at", "ingested_at").alias("lag_seconds"),
        (delay > F.make_dt_interval(F.lit(0), F.lit(late_hours))).alias("late"),
    )


def stream_ingest_lag(change_stream: DataFrame, root: str) -> None:
    data, cp = _paths(root)
    run_to_sink(lag_rows(change_stream), data, cp)


def ingest_lag_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Per ingest hour: stored rows, distinct changes, late changes and worst lag."""
    data, _ = _paths(root)
    rows = committed(spark, data, LAG_SCHEMA)
    return rows.groupBy("ingest_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("change_id").alias("distinct_changes"),
        F.count_distinct(F.when(F.col("late"), F.col("change_id"))).alias("late_changes"),
        F.max("lag_seconds").alias("max_lag_seconds"),
    )


# --- latest run -------------------------------------------------------------------------


def stream_run_history(history_stream: DataFrame, root: str) -> None:
    data, cp = _paths(root)
    run_to_sink(history_stream, data, cp)


def latest_run_from_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each model's latest committed run (greatest recorded_at, then model_version)."""
    data, _ = _paths(root)
    return latest_run_per_model(committed(spark, data, RUN_HISTORY))


# --- all jobs of the change feed --------------------------------------------------------


def run_change_feed(spark: SparkSession, change_stream: DataFrame, snapshot: DataFrame, work: str, s: Settings) -> DataFrame:
    """Run the item, gap and completion jobs over what has arrived, and report where they stand.

    Tables and progress live under ``work``: called again, all jobs go on after the last change
    they took in. One row: changes read by this call, items, gaps, completions and late_dropped.
    """
    seen = F.coalesce(F.sum("changes"), F.lit(0))
    before = ItemTable(spark, f"{work}/items/items", snapshot).table.commits().agg(seen).first()[0]
    # The gap job works on the item job's table, so changes are merged once.
    gaps = stream_service_gaps(spark, change_stream, snapshot, f"{work}/items", s)
    items = stream_items(spark, change_stream, snapshot, f"{work}/items")
    stream_completions(change_stream, f"{work}/completions")
    counts = completions_per_area_15min(spark, f"{work}/completions")
    rows = F.count(F.lit(1))
    status = items.table.commits().agg((seen - before).alias("changes_read"))
    for part in (
        items.items().agg(rows.alias("items")),
        gaps.agg(rows.alias("gaps")),
        counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("completions", "late_dropped")]),
    ):
        status = status.crossJoin(part)
    return status


# Reference SQL (DuckDB) of the final tables over the whole change feed.
COMPLETIONS_PER_AREA_15MIN_SQL = """
WITH c AS (
  SELECT DISTINCT change_id, regexp_replace(sector_code, '[0-9]', '', 'g') AS area,
         time_bucket(INTERVAL 15 MINUTE, delivery_completed_at + INTERVAL 9 HOUR) AS window_start, ingested_at
  FROM delivery_item_changes
  WHERE op IN ('INSERT', 'UPDATE') AND status = 'DELIVERY_COMPLETE' AND delivery_completed_at IS NOT NULL
)
SELECT area, window_start,
       count(*) FILTER (WHERE ingested_at <= window_start - INTERVAL 9 HOUR + INTERVAL 15 MINUTE + INTERVAL 2 HOUR) AS completions,
       count(*) FILTER (WHERE ingested_at > window_start - INTERVAL 9 HOUR + INTERVAL 15 MINUTE + INTERVAL 2 HOUR) AS late_dropped
FROM c GROUP BY 1, 2
"""

INGEST_LAG_MONITOR_SQL = """
SELECT date_trunc('hour', ingested_at) AS ingest_hour, count(*) AS rows, count(DISTINCT change_id) AS distinct_changes,
       count(DISTINCT change_id) FILTER (WHERE ingested_at - changed_at > INTERVAL 3 HOUR) AS late_changes,
       max(CAST(trunc((epoch_us(ingested_at) - epoch_us(changed_at)) / 1000000) AS BIGINT)) AS max_lag_seconds
FROM delivery_item_changes GROUP BY 1
"""
