"""Incremental maintenance of the stored service-gap table.

A stop's gap depends only on the qualifying completions of its own route, and whether a
completion qualifies depends on its own fields, the lookback cutoff, and the volume of
its driver-day. So between two runs only these routes can change:

* routes of changed items, before and after the change;
* routes with any item in a driver-day that holds a changed item, before or after the
  change (the day's volume, and so its band, may have moved);
* routes with items in the work days the moving cutoff crosses, or completed in the
  window the cutoff leaves behind;
* routes of items stored more than once on either side.

A refresh recomputes exactly those routes from the current items -- the route window
runs over their candidates only -- and keeps every other stored row unchanged, so the
refreshed table equals a full recompute while sorting only a day's worth of routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.functions import local_date, ntz_literal
from dwell.plans import extract
from dwell.settings import Settings
from dwell.sources.tables import ITEM_COLUMNS


def _days(rows: DataFrame, s: Settings) -> DataFrame:
    return rows.select("driver_id", local_date("box_assigned_at", s.utc_offset_hours).alias("work_date"))


def affected_routes(
    old_items: DataFrame, current_items: DataFrame, changed_ids: DataFrame, old: Settings, new: Settings, unique: bool = False
) -> DataFrame:
    """route_id of every route whose gaps may differ between the two runs (NULL is a route).

    Items stored more than once on either side count as changed too: collapsing repeated
    copies changes their route's order and their driver-day's volume without any entry
    in the change log. With ``unique`` both tables are known to hold every item once.
    """
    ids = changed_ids.select("item_id")
    for table in () if unique else (old_items, current_items):
        ids = ids.unionByName(table.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("item_id"))
    ids = ids.distinct()
    touched = old_items.select(*ITEM_COLUMNS).unionByName(current_items.select(*ITEM_COLUMNS)).join(ids, "item_id", "left_semi")
    days = _days(touched, new).where(F.col("driver_id").isNotNull() & F.col("work_date").isNotNull()).distinct()
    # All other items are the same on both sides, so the current ones are enough to look through.
    wd = local_date("box_assigned_at", new.utc_offset_hours)
    in_days = current_items.withColumn("work_date", wd).join(days, ["driver_id", "work_date"], "left_semi")
    routes = touched.select("route_id").unionByName(in_days.select("route_id"))
    if old.cutoff != new.cutoff:
        lo, hi = sorted([old.cutoff, new.cutoff])
        boundary = wd.between(*(local_date(ntz_literal(t), new.utc_offset_hours) for t in (lo, hi))) | (
            (F.col("delivery_completed_at") >= ntz_literal(lo)) & (F.col("delivery_completed_at") < ntz_literal(hi))
        )
        routes = routes.unionByName(current_items.where(boundary).select("route_id"))
    return routes.distinct()


def recompute_routes(current_items: DataFrame, routes: DataFrame, s: Settings) -> DataFrame:
    """Service gaps of the given routes only, from the current items."""
    candidates = extract.lag_input_rows(current_items, s)
    mine = candidates.join(routes, candidates["route_id"].eqNullSafe(routes["route_id"]), "left_semi")
    return extract.gaps_from_candidates(mine, extract.hot_routes(current_items), s)


def refresh_gaps(
    stored: DataFrame, old_items: DataFrame, current_items: DataFrame, changed_ids: DataFrame, old: Settings, new: Settings
) -> DataFrame:
    """The stored gap table brought from ``old`` to ``new`` settings and items."""
    routes = affected_routes(old_items, current_items, changed_ids, old, new)
    keep = stored.join(routes, stored["route_id"].eqNullSafe(routes["route_id"]), "left_anti").where(
        F.col("completed_at") >= ntz_literal(new.cutoff)
    )
    return keep.unionByName(recompute_routes(current_items, routes, new))
