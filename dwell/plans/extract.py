"""Service-gap extraction: raw delivery items to one row per timed stop.

The pipeline, in plan order:

1. driver-day volume over rows assigned within the lookback (every status counts);
2. candidate completions: in a driver-day whose volume lies in the band, completed
   within the lookback, status exactly complete, no failure time, route type present and
   not excluded;
3. the previous candidate completion on the same route (NULL routes form one route),
   ordered by completion time then item id; the first stop of a route has none;
4. the local hour filter, applied *after* the previous stop is found, so a 16:01 stop
   is still timed from a 15:58 one.

String comparisons are exact (case and white space matter), as in the source database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.functions import (
    area_from_sector,
    ntz_literal,
    elapsed_minutes,
    epoch_hours,
    local_date,
    local_hour,
    local_weekday,
)
from dwell.operators.sequence import hot_keys, ordered_neighbours
from dwell.settings import DEFAULT, Settings


def _cutoff(s: Settings):
    return ntz_literal(s.cutoff)


def driver_day_volume(items: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Items per driver and local work day, among rows assigned at or after the cutoff.

    Every stored row counts, whatever its status, repeats included; a NULL driver forms
    its own group. ``in_band`` marks the days whose volume lies in the training band.
    The count is a partial (map-side) aggregate, so only one row per driver-day and task
    is shuffled.
    """
    return (
        items.where(F.col("box_assigned_at") >= _cutoff(s))
        .groupBy(
            "driver_id", local_date("box_assigned_at", s.utc_offset_hours).alias("work_date")
        )
        .agg(F.count(F.lit(1)).alias("item_count"))
        .withColumn("in_band", F.col("item_count").between(s.volume_low, s.volume_high))
    )


def lag_input_rows(items: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Rows that qualify for gap computation, before ordering and the hour test.

    The kept driver-days are semi-joined on (driver_id, work_date): a NULL driver or
    assignment time never matches. The day table has one row per driver-day; adaptive
    execution broadcasts it when its measured size is small and falls back to a
    shuffled join otherwise.
    """
    days = driver_day_volume(items, s).where("in_band").select("driver_id", "work_date")
    candidates = items.where(
        (F.col("delivery_completed_at") >= _cutoff(s))
        & (F.col("status") == F.lit(s.completed_status))
        & F.col("delivery_failed_at").isNull()
        & F.col("route_type").isNotNull()
        & (F.col("route_type") != F.lit(s.excluded_route_type))
        & F.col("driver_id").isNotNull()
        & F.col("box_assigned_at").isNotNull()
    ).withColumn("work_date", local_date("box_assigned_at", s.utc_offset_hours))
    return candidates.join(days, on=["driver_id", "work_date"], how="left_semi").select(
        "item_id", "driver_id", "route_id", "sector_code", "delivery_completed_at", "work_date"
    )


def hour_bucket(ts: str = "delivery_completed_at"):
    """Hour number of a time: the sub-group that splits one long route over many tasks."""
    return epoch_hours(ts)


def hot_routes(items: DataFrame) -> DataFrame | None:
    """Routes with too many items for one task, usually none or only the NULL route."""
    return hot_keys(items, ["route_id"])


def previous_completion_rows(candidates: DataFrame, hot: DataFrame | None, with_index: bool = True) -> DataFrame:
    """Attach the previous completion on the route (and the 1-based stop index)."""
    return ordered_neighbours(
        candidates,
        keys=["route_id"],
        order=["delivery_completed_at", "item_id"],
        value="delivery_completed_at",
        bucket=hour_bucket(),
        prev_name="prev_completed_at",
        index_name="stop_index" if with_index else None,
        hot=hot,
    )


def previous_completion(candidates: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """One row per candidate with its stop index, previous completion and gap minutes."""
    return previous_completion_rows(candidates, hot).select(
        "item_id",
        "route_id",
        "delivery_completed_at",
        "stop_index",
        "prev_completed_at",
        elapsed_minutes("prev_completed_at", "delivery_completed_at").alias("gap_minutes"),
    )


EXTRACT_COLUMNS = ("item_id", "area", "route_id", "completed_at", "weekday", "hour", "service_minutes")


def service_time_extract(items: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Per-stop service gaps: whole minutes since the previous qualifying completion.

    Output: item_id, area, route_id, completed_at (UTC), weekday (local, Monday 0),
    hour (local) and service_minutes.
    """
    return service_gaps(items, s).select(*EXTRACT_COLUMNS)


def service_gaps(items: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """The extract with the driver of each stop kept alongside."""
    return _gaps(lag_input_rows(items, s), hot_routes(items), s)


def gaps_from_candidates(candidates: DataFrame, hot: DataFrame | None = None, s: Settings = DEFAULT) -> DataFrame:
    """The extract computed from a given set of candidate rows (whole routes)."""
    return _gaps(candidates, hot, s).select(*EXTRACT_COLUMNS)


def _gaps(candidates: DataFrame, hot: DataFrame | None, s: Settings) -> DataFrame:
    timed = previous_completion_rows(candidates, hot, with_index=False)
    hour = local_hour("delivery_completed_at", s.utc_offset_hours)
    return timed.where(F.col("prev_completed_at").isNotNull() & hour.isin(list(s.allowed_hours))).select(
        "driver_id",
        "item_id",
        area_from_sector("sector_code").alias("area"),
        "route_id",
        F.col("delivery_completed_at").alias("completed_at"),
        local_weekday("delivery_completed_at", s.utc_offset_hours).alias("weekday"),
        hour.alias("hour"),
        elapsed_minutes("prev_completed_at", "delivery_completed_at").alias("service_minutes"),
    )


def local_calendar_fields(items: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Local assignment and completion times, work date, weekday and hour of every row."""
    off = s.utc_offset_hours
    return items.select(
        "item_id",
        (F.col("box_assigned_at") + F.make_dt_interval(F.lit(0), F.lit(off))).alias("assigned_local"),
        (F.col("delivery_completed_at") + F.make_dt_interval(F.lit(0), F.lit(off))).alias(
            "completed_local"
        ),
        local_date("box_assigned_at", off).alias("work_date"),
        local_weekday("delivery_completed_at", off).alias("weekday"),
        local_hour("delivery_completed_at", off).alias("hour"),
    )


def area_from_sector_counts(items: DataFrame) -> DataFrame:
    """Each distinct non-NULL sector code with its area and stored row count."""
    return (
        items.where(F.col("sector_code").isNotNull())
        .groupBy("sector_code")
        .agg(F.count(F.lit(1)).alias("items"))
        .select("sector_code", area_from_sector("sector_code").alias("area"), "items")
    )


def service_time_extract_sql(
    table: str = "delivery_items", cutoff: str = "2026-08-03 03:00:00", with_driver: bool = False
) -> str:
    """Reference SQL (DuckDB) for the extraction over ``table`` with a lookback cutoff."""
    driver = "driver_id, " if with_driver else ""
    return f"""
WITH days AS (
  SELECT driver_id, CAST(box_assigned_at + INTERVAL 9 HOUR AS DATE) AS work_date
  FROM {table}
  WHERE box_assigned_at >= TIMESTAMP '{cutoff}'
  GROUP BY 1, 2 HAVING count(*) BETWEEN 5 AND 70
), cand AS (
  SELECT i.* FROM {table} i JOIN days d
    ON i.driver_id = d.driver_id AND CAST(i.box_assigned_at + INTERVAL 9 HOUR AS DATE) = d.work_date
  WHERE i.delivery_completed_at >= TIMESTAMP '{cutoff}'
    AND i.status = 'DELIVERY_COMPLETE' AND i.delivery_failed_at IS NULL
    AND i.route_type IS NOT NULL AND i.route_type <> 'EXCLUDED'
), lagged AS (
  SELECT *, lag(delivery_completed_at) OVER (
      PARTITION BY route_id ORDER BY delivery_completed_at, item_id) AS prev
  FROM cand
)
SELECT {driver}item_id, regexp_replace(sector_code, '[0-9]', '', 'g') AS area, route_id,
       delivery_completed_at AS completed_at,
       CAST(isodow(delivery_completed_at + INTERVAL 9 HOUR) - 1 AS INTEGER) AS weekday,
       CAST(hour(delivery_completed_at + INTERVAL 9 HOUR) AS INTEGER) AS hour,
       CAST((epoch_us(delivery_completed_at) - epoch_us(prev)) // 60000000 AS BIGINT) AS service_minutes
FROM lagged
WHERE prev IS NOT NULL
  AND hour(delivery_completed_at + INTERVAL 9 HOUR) IN (16, 17, 18, 19, 20, 21, 22, 23, 0, 1, 2, 3)
"""


# Reference SQL (DuckDB) for the extraction at the default as_of; views are named as tables.
SERVICE_TIME_EXTRACT_SQL = service_time_extract_sql()

DRIVER_DAY_VOLUME_SQL = """
SELECT driver_id, CAST(box_assigned_at + INTERVAL 9 HOUR AS DATE) AS work_date,
       count(*) AS item_count, count(*) BETWEEN 5 AND 70 AS in_band
FROM delivery_items
WHERE box_assigned_at >= TIMESTAMP '2026-08-03 03:00:00'
GROUP BY 1, 2
"""

LAG_INPUT_ROWS_SQL = """
WITH days AS (
  SELECT driver_id, CAST(box_assigned_at + INTERVAL 9 HOUR AS DATE) AS work_date
  FROM delivery_items
  WHERE box_assigned_at >= TIMESTAMP '2026-08-03 03:00:00'
  GROUP BY 1, 2 HAVING count(*) BETWEEN 5 AND 70
)
SELECT i.item_id, i.driver_id, i.route_id, i.sector_code, i.delivery_completed_at, d.work_date
FROM delivery_items i JOIN days d
  ON i.driver_id = d.driver_id AND CAST(i.box_assigned_at + INTERVAL 9 HOUR AS DATE) = d.work_date
WHERE i.delivery_completed_at >= TIMESTAMP '2026-08-03 03:00:00'
  AND i.status = 'DELIVERY_COMPLETE' AND i.delivery_failed_at IS NULL
  AND i.route_type IS NOT NULL AND i.route_type <> 'EXCLUDED'
"""

LOCAL_CALENDAR_FIELDS_SQL = """
SELECT item_id, box_assigned_at + INTERVAL 9 HOUR AS assigned_local,
       delivery_completed_at + INTERVAL 9 HOUR AS completed_local,
       CAST(box_assigned_at + INTERVAL 9 HOUR AS DATE) AS work_date,
       CAST(isodow(delivery_completed_at + INTERVAL 9 HOUR) - 1 AS INTEGER) AS weekday,
       CAST(hour(delivery_completed_at + INTERVAL 9 HOUR) AS INTEGER) AS hour
FROM delivery_items
"""

AREA_FROM_SECTOR_SQL = """
SELECT sector_code, regexp_replace(sector_code, '[0-9]', '', 'g') AS area, count(*) AS items
FROM delivery_items WHERE sector_code IS NOT NULL GROUP BY sector_code
"""

PREVIOUS_COMPLETION_SQL = f"""
WITH c AS ({LAG_INPUT_ROWS_SQL})
SELECT item_id, route_id, delivery_completed_at,
       row_number() OVER w AS stop_index,
       lag(delivery_completed_at) OVER w AS prev_completed_at,
       CAST((epoch_us(delivery_completed_at) - epoch_us(lag(delivery_completed_at) OVER w)) // 60000000 AS BIGINT)
         AS gap_minutes
FROM c WINDOW w AS (PARTITION BY route_id ORDER BY delivery_completed_at, item_id)
"""
