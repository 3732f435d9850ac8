"""Service gaps maintained continuously from the change stream.

The item table takes in each micro-batch of changes; the gap table follows it, version by version.
The first version gives all gaps. From then on only the routes that a batch can affect (see
``dwell.plans.incremental``) are recomputed, from the items after the batch. The gap table is stored
in buckets of routes, so only the buckets of those routes are written anew. After a stop at any
point, the gap table goes on from the last version that it has followed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwell.plans import extract, incremental
from dwell.settings import Settings
from dwell.sources.tables import DELIVERY_ITEMS
from dwell.streaming.items import ItemTable, stream_items
from dwell.streaming.keyed_table import KeyedTable
from dwell.workspace import stored_side


def _follow(gaps: KeyedTable, items: ItemTable, version: int, s: Settings) -> None:
    """Bring the gap table from the version before to ``version`` of the item table."""
    after = items.items(before=version + 1)
    changed = items.table.changed_keys(version)
    if changed is None or not gaps.exists(before=version) or not items.table.exists(before=version):
        gaps.replace(extract.service_time_extract(after, s), version)
        return
    routes = incremental.affected_routes(items.items(before=version), after, changed, s, s, unique=True).transform(stored_side)
    touched = gaps.buckets_of(routes)
    stored = gaps.read(version, touched)
    others = stored.join(routes, stored["route_id"].eqNullSafe(routes["route_id"]), "left_anti")
    gaps.replace(others.unionByName(incremental.recompute_routes(after, routes, s)), version, touched)


def stream_service_gaps(
    spark: SparkSession, change_stream: DataFrame, snapshot: DataFrame, root: str, s: Settings
) -> DataFrame:
    """Run the stream over all available changes and return the maintained gap table.

    The item table under ``root`` is that of ``stream_items``; both jobs can share the folder.
    """
    items = stream_items(spark, change_stream, snapshot, root)
    no_gaps = extract.service_time_extract(spark.createDataFrame([], DELIVERY_ITEMS), s)
    gaps = KeyedTable(spark, f"{root}/gaps", "route_id", no_gaps.schema)
    for version in items.versions_after(gaps.last_version()):
        _follow(gaps, items, version, s)
    if not gaps.exists():
        gaps.replace(extract.service_time_extract(items.items(), s), version=-1)
    return gaps.read()
