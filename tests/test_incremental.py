"""Incremental gap maintenance equals a full recompute, in batch and streaming form."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from conftest import rows_of
from dwell.plans import extract, incremental
from dwell.settings import DEFAULT
from dwell.sources import read_table
from dwell.sources.tables import ITEM_COLUMNS, SCHEMAS
from dwell.streaming import gaps
from dwell.streaming.items import ItemTable

NEXT = DEFAULT.with_as_of(dt.datetime(2026, 11, 3, 3, 0, 0))


def test_refresh_without_changes_only_moves_the_cutoff(spark, root):
    snapshot = read_table(spark, root, "delivery_items")
    no_changes = spark.createDataFrame([], SCHEMAS["delivery_item_changes"])
    stored = extract.service_time_extract(snapshot, DEFAULT)
    refreshed = incremental.refresh_gaps(stored, snapshot, snapshot, no_changes, DEFAULT, NEXT)
    assert rows_of(refreshed) == rows_of(extract.service_time_extract(snapshot, NEXT))


def _delivered(item, minute, change=None):
    """A made-up delivery on one of two routes; with a change number, a row of the change log."""
    done = dt.datetime(2026, 11, 1, 8) + dt.timedelta(minutes=minute)
    row = {
        "item_id": item, "driver_id": item % 2, "route_id": item % 2, "sector_code": "A1", "route_type": "REGULAR",
        "status": "DELIVERY_COMPLETE", "box_assigned_at": dt.datetime(2026, 11, 1), "delivery_completed_at": done, "delivery_failed_at": None,
    }
    return row if change is None else row | {"change_id": change, "op": "UPDATE", "changed_at": done, "ingested_at": done}


def test_gap_job_catches_up_with_items_taken_in_before(spark, tmp_path):
    snapshot = spark.createDataFrame([_delivered(i, 5 * i) for i in range(40)], SCHEMAS["delivery_items"])
    batches = [[_delivered(i, 5 * i + 2, change=i)] for i in (3, 8, 13)]
    frames = [spark.createDataFrame(rows, SCHEMAS["delivery_item_changes"]) for rows in batches]
    items = ItemTable(spark, str(tmp_path / "items"), snapshot)
    for version, batch in enumerate(frames):
        items.apply(batch, version)
    (tmp_path / "feed").mkdir()  # nothing new has arrived
    stream = spark.readStream.schema(SCHEMAS["delivery_item_changes"]).parquet(str(tmp_path / "feed"))
    final = gaps.stream_service_gaps(spark, stream, snapshot, str(tmp_path), NEXT)
    assert rows_of(final) == rows_of(extract.service_time_extract(items.items().select(*ITEM_COLUMNS), NEXT))
    assert spark.read.json(str(tmp_path / "gaps/commits")).count() == 3
