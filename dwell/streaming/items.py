"""The item table kept current from the change stream, item by item.

The stored table holds each item's last entry in commit order, deletions included, so a change that
arrives after a newer one, or once more, never overrides it. A batch is merged with the buckets of
its own items only; neither the snapshot nor earlier changes are read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.operators import changes as ch
from dwell.sources.tables import DELIVERY_ITEM_CHANGES, DELIVERY_ITEMS
from dwell.streaming.keyed_table import BUCKETS, PART, KeyedTable


class ItemTable:
    """Items under ``root``; the first batch merges with the snapshot, later ones with the table."""

    def __init__(self, spark: SparkSession, root: str, snapshot: DataFrame, buckets: int = BUCKETS) -> None:
        self._no_items, no_changes = (spark.createDataFrame([], schema) for schema in (DELIVERY_ITEMS, DELIVERY_ITEM_CHANGES))
        self._start = ch.item_entries(snapshot, no_changes)
        self.table = KeyedTable(spark, root, "item_id", self._start.schema, buckets)

    def apply(self, batch: DataFrame, version: int) -> None:
        """Merge a batch of changes; doing so again changes nothing."""
        touched = self.table.buckets_of(batch) if self.table.exists(version) else None
        stored = self._start if touched is None else self.table.read(version, touched)
        self.table.replace(self.merged(stored, batch), version, touched, changes=batch)

    def merged(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        """The last entry of every item; rows are shuffled once for merging and writing."""
        entries = stored.unionByName(ch.item_entries(self._no_items, batch))
        return ch.latest_entries(self.table.in_parts(entries), PART)

    def items(self, before: int | None = None) -> DataFrame:
        """Nine item columns and last_change_id of every item, now or before a version."""
        known = self.table.exists(before)
        return ch.surviving_items(self.table.read(before) if known else ch.latest_entries(self._start))

    def versions_after(self, version: int | None) -> list[int]:
        """Numbers of the batches taken in after a version (None: all), in order."""
        later = self.table.commits().where(F.col("version") > (-1 if version is None else version))
        return [r["version"] for r in later.select("version").orderBy("version").collect()]


def run_batches(change_stream: DataFrame, apply, checkpoint: str) -> None:
    """Give every batch of what has arrived to ``apply``, and stop; a later call goes on from there."""
    writer = change_stream.select(*ch.CHANGE_COLUMNS).writeStream.foreachBatch(apply)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def stream_items(spark: SparkSession, change_stream: DataFrame, snapshot: DataFrame, root: str) -> ItemTable:
    """Take in all changes that have arrived since the last call and return the item table."""
    table = ItemTable(spark, f"{root}/items", snapshot)
    run_batches(change_stream, table.apply, f"{root}/_checkpoint")
    return table
