"""Declared schemas of the delivery tables and their Parquet readers.

Schemas are declared rather than inferred so that a source which drifts (a timestamp
written with a zone, an id written as text) fails at the scan instead of silently
changing results downstream. Zone-less timestamps are ``timestamp_ntz`` holding UTC.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NTZ = T.TimestampNTZType()

ITEM_COLUMNS = (
    "item_id",
    "driver_id",
    "route_id",
    "sector_code",
    "route_type",
    "status",
    "box_assigned_at",
    "delivery_completed_at",
    "delivery_failed_at",
)

DELIVERY_ITEMS = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("driver_id", T.LongType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("sector_code", T.StringType()),
        T.StructField("route_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("box_assigned_at", _NTZ),
        T.StructField("delivery_completed_at", _NTZ),
        T.StructField("delivery_failed_at", _NTZ),
    ]
)

DELIVERY_ITEM_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", _NTZ),
        T.StructField("ingested_at", _NTZ),
    ]
    + [f for f in DELIVERY_ITEMS.fields if f.name != "item_id"]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("route_id", T.LongType()),
        T.StructField("stop_seq", T.IntegerType()),
        T.StructField("sector_code", T.StringType()),
        T.StructField("eta_at", _NTZ),
        T.StructField("requested_at", _NTZ),
    ]
)

# The legacy export keeps every value as text; parsing is the cleaning job's work.
SERVICE_GAP_EXPORTS = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("area", T.StringType()),
        T.StructField("shipping_container_id", T.LongType()),
        T.StructField("timestamp_delivery_complete", T.StringType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("target_minutes", T.StringType()),
    ]
)

SPLIT_SUMMARY = T.StructType(
    [
        T.StructField("train_rows", T.LongType()),
        T.StructField("valid_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("train_min_ts", T.StringType()),
        T.StructField("train_max_ts", T.StringType()),
        T.StructField("valid_min_ts", T.StringType()),
        T.StructField("valid_max_ts", T.StringType()),
        T.StructField("test_min_ts", T.StringType()),
        T.StructField("test_max_ts", T.StringType()),
    ]
)

METRIC_NAMES = tuple(
    f"{split}_{m}" for split in ("train", "valid", "test") for m in ("rmse", "mae", "mape", "r2")
) + ("under_10", "under_30")

RUN_HISTORY = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("trained_at_kst", T.StringType()),
        T.StructField("storage_root", T.StringType()),
        T.StructField("model_key", T.StringType()),
        T.StructField("metadata_key", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("feature_columns", T.ArrayType(T.StringType())),
        T.StructField("categorical_features", T.ArrayType(T.StringType())),
        T.StructField("allowed_hours", T.ArrayType(T.IntegerType())),
        T.StructField(
            "filters",
            T.StructType(
                [
                    T.StructField("target_min_exclusive", T.IntegerType()),
                    T.StructField("target_max_inclusive", T.IntegerType()),
                    T.StructField("quartiles_kept", T.ArrayType(T.StringType())),
                ]
            ),
        ),
        T.StructField(
            "dataset",
            T.StructType(
                [
                    T.StructField("raw_rows", T.LongType()),
                    T.StructField("processed_rows", T.LongType()),
                    T.StructField("unique_sector_count", T.LongType()),
                ]
            ),
        ),
        T.StructField("split_summary", SPLIT_SUMMARY),
        T.StructField(
            "metrics", T.StructType([T.StructField(m, T.DoubleType()) for m in METRIC_NAMES])
        ),
        T.StructField("recorded_at", _NTZ),
    ]
)

TIME_BLOCKS = T.StructType(
    [
        T.StructField("hour", T.IntegerType()),
        T.StructField("block_label", T.StringType()),
        T.StructField("block_order", T.IntegerType()),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", _NTZ),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "delivery_items": DELIVERY_ITEMS,
    "delivery_item_changes": DELIVERY_ITEM_CHANGES,
    "score_requests": SCORE_REQUESTS,
    "service_gap_exports": SERVICE_GAP_EXPORTS,
    "run_history": RUN_HISTORY,
    "time_blocks": TIME_BLOCKS,
    "events": EVENTS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (a file or a folder of Parquet parts)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as a file stream: every Parquet file that lands under it is a new batch.

    A table stored as one ``<name>.parquet`` file is streamed from its folder with a file
    filter; a table stored as a folder of parts is streamed from that folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
