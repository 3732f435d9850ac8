"""What changed between the service gaps of two daily runs, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.functions import ntz_literal
from dwell.operators.changes import CURRENT_ITEM_STATE_SQL, item_changes
from dwell.plans import extract
from dwell.settings import Settings
from dwell.workspace import checkpointed


def explain_gap_changes(snapshot: DataFrame, changes: DataFrame, old: Settings, new: Settings) -> DataFrame:
    """Gaps that only one of the two runs has, or that differ, each with its first cause.

    The old run saw the snapshot at ``old.as_of``; the new one sees it with all changes at
    ``new.as_of``. Causes, first to last: the item was inserted, deleted or corrected; it expired
    from the lookback; or its context did it, the route's other stops or the driver-day's volume.
    """
    items = item_changes(snapshot, changes).transform(checkpointed)
    gaps = []
    for side, s in (("old", old), ("new", new)):
        known = items.where(F.col(side).isNotNull()).select(f"{side}.*")
        found = extract.service_time_extract(known, s)
        gaps.append(found.select("item_id", F.struct(*[c for c in found.columns if c != "item_id"]).alias(f"{side}_gap")))
    differing = gaps[0].join(gaps[1], "item_id", "full").where(~F.col("old_gap").eqNullSafe(F.col("new_gap")))
    own = (
        F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").when(~F.col("old").eqNullSafe(F.col("new")), "corrected")
    )
    causes = items.select("item_id", own.alias("cause")).where(F.col("cause").isNotNull())
    expired = F.coalesce("old_gap.completed_at", "new_gap.completed_at") < ntz_literal(new.cutoff)
    return differing.join(causes, "item_id", "left").select(
        "item_id",
        F.when(F.col("old_gap").isNull(), "added").when(F.col("new_gap").isNull(), "removed").otherwise("changed").alias("change"),
        F.col("old_gap.service_minutes").alias("old_minutes"),
        F.col("new_gap.service_minutes").alias("new_minutes"),
        F.coalesce(F.col("cause"), F.when(expired, "expired"), F.lit("context")).alias("cause"),
    )


# Reference SQL (DuckDB) over delivery_items and delivery_item_changes, for the runs of
# 2026-11-01 and 2026-11-03, 03:00 UTC.
EXPLAIN_GAP_CHANGES_SQL = f"""
WITH old_items AS (SELECT DISTINCT * FROM delivery_items),
new_items AS (SELECT * EXCLUDE (last_change_id) FROM ({CURRENT_ITEM_STATE_SQL})),
o AS ({extract.service_time_extract_sql("old_items", "2026-08-03 03:00:00")}),
n AS ({extract.service_time_extract_sql("new_items", "2026-08-05 03:00:00")}),
corrected AS (SELECT item_id FROM (SELECT * FROM new_items EXCEPT SELECT * FROM old_items))
SELECT coalesce(o.item_id, n.item_id) AS item_id,
       CASE WHEN o.item_id IS NULL THEN 'added' WHEN n.item_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.service_minutes AS old_minutes, n.service_minutes AS new_minutes,
       CASE WHEN coalesce(o.item_id, n.item_id) NOT IN (SELECT item_id FROM old_items) THEN 'inserted'
            WHEN coalesce(o.item_id, n.item_id) NOT IN (SELECT item_id FROM new_items) THEN 'deleted'
            WHEN coalesce(o.item_id, n.item_id) IN (SELECT item_id FROM corrected) THEN 'corrected'
            WHEN coalesce(o.completed_at, n.completed_at) < TIMESTAMP '2026-08-05 03:00:00' THEN 'expired'
            ELSE 'context' END AS cause
FROM o FULL JOIN n ON o.item_id = n.item_id
WHERE (o.item_id, o.area, o.route_id, o.completed_at, o.weekday, o.hour, o.service_minutes) IS DISTINCT FROM
      (n.item_id, n.area, n.route_id, n.completed_at, n.weekday, n.hour, n.service_minutes)
"""
