"""Operational reports over the delivery tables: service-time profiles, volumes,
failure rates, data quality and the run history.

Each report is one or two grouped aggregates with partial (map-side) aggregation, so a
hot group -- one busy sector, say -- is pre-aggregated in every task before the shuffle.
Exact percentiles use ``percentile``, whose buffer holds one counter per distinct value
(at most twenty whole minutes for range-valid gaps).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwell.functions import (
    area_from_sector,
    elapsed_minutes,
    local_date,
    local_hour,
    ntz_literal,
    week_start,
)
from dwell.operators.sequence import dealt_by, dense_rank_global
from dwell.settings import DEFAULT, ROUTE_TYPES, STATUSES, Settings
from dwell.workspace import checkpointed

ITEM_CHECK_COLUMNS = (
    "driver_id", "route_id", "sector_code", "route_type", "status",
    "box_assigned_at", "delivery_completed_at", "delivery_failed_at",
)


def _cnt():
    return F.count(F.lit(1))


def area_hour_service_profile(valid: DataFrame) -> DataFrame:
    """Per (area, weekday, hour): rows, mean, exact median and 90th percentile, and the
    cell's share of its area's rows."""
    y = F.col("service_minutes").cast("double")
    cells = valid.groupBy("area", "weekday", "hour").agg(
        _cnt().alias("rows"),
        F.avg(y).alias("mean_minutes"),
        F.percentile(y, F.array(F.lit(0.5), F.lit(0.9))).alias("_p"),
    )
    per_area = Window.partitionBy("area")
    return cells.select(
        "area", "weekday", "hour", "rows", "mean_minutes",
        F.col("_p")[0].alias("median_minutes"),
        F.col("_p")[1].alias("p90_minutes"),
        (F.col("rows") / F.sum("rows").over(per_area)).alias("share_of_area"),
    )


def driver_service_time_stats(valid_with_driver: DataFrame) -> DataFrame:
    """Per driver: stops, mean and exact median minutes, distinct areas, speed rank."""
    y = F.col("service_minutes").cast("double")
    drivers = valid_with_driver.groupBy("driver_id").agg(
        _cnt().alias("stops"),
        F.avg(y).alias("mean_minutes"),
        F.percentile(y, F.lit(0.5)).alias("median_minutes"),
        F.count_distinct("area").alias("areas"),
    )
    ranked = dense_rank_global(drivers, "mean_minutes", F.floor(1000 * F.col("mean_minutes")), name="speed_rank")
    return ranked.select("driver_id", "stops", "mean_minutes", "median_minutes", "areas", "speed_rank")


def route_day_summary(items: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Per route: work date, drivers, items by outcome, first and last completion, span."""
    done = (F.col("status") == s.completed_status) & F.col("delivery_completed_at").isNotNull()
    out = items.where(F.col("route_id").isNotNull()).groupBy("route_id").agg(
        F.min(local_date("box_assigned_at", s.utc_offset_hours)).alias("work_date"),
        F.count_distinct("driver_id").alias("drivers"),
        _cnt().alias("items"),
        F.count_if(done).alias("completed"),
        F.count_if(F.col("status") == s.failed_status).alias("failed"),
        F.min(F.when(done, F.col("delivery_completed_at"))).alias("first_completed_at"),
        F.max(F.when(done, F.col("delivery_completed_at"))).alias("last_completed_at"),
    )
    return out.withColumn("span_minutes", elapsed_minutes("first_completed_at", "last_completed_at"))


def failure_rate_by_area_hour(items: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Attempts, failures and failure rate per area and local hour of the outcome."""
    outcome = F.when(F.col("status") == s.failed_status, F.col("delivery_failed_at")).when(
        F.col("status") == s.completed_status, F.col("delivery_completed_at")
    )
    rows = items.where(F.col("box_assigned_at") >= ntz_literal(s.cutoff)).select(
        area_from_sector("sector_code").alias("area"),
        outcome.alias("outcome_at"),
        (F.col("status") == s.failed_status).alias("_failed"),
    ).where(F.col("outcome_at").isNotNull())
    out = rows.groupBy("area", local_hour("outcome_at", s.utc_offset_hours).alias("hour")).agg(
        _cnt().alias("attempts"), F.count_if("_failed").alias("failures")
    )
    return out.withColumn("failure_rate", F.col("failures") / F.col("attempts"))


def sector_daily_volume_top(items: DataFrame, k: int = 5, s: Settings = DEFAULT) -> DataFrame:
    """The k busiest sector codes of each local work day and their share of the day."""
    day = items.where(F.col("box_assigned_at").isNotNull() & F.col("sector_code").isNotNull()).select(
        local_date("box_assigned_at", s.utc_offset_hours).alias("work_date"), "sector_code"
    )
    counts = day.groupBy("work_date", "sector_code").agg(_cnt().alias("items"))
    w = Window.partitionBy("work_date").orderBy(F.col("items").desc(), F.col("sector_code").asc())
    per_day = Window.partitionBy("work_date")
    ranked = counts.select(
        "work_date", "sector_code", "items",
        F.row_number().over(w).alias("rank"),
        (F.col("items") / F.sum("items").over(per_day)).alias("share"),
    )
    return ranked.where(F.col("rank") <= k).select("work_date", "rank", "sector_code", "items", "share")


def daily_status_counts(items: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Items, distinct items and distinct drivers per local work day and status."""
    return items.groupBy(local_date("box_assigned_at", s.utc_offset_hours).alias("work_date"), "status").agg(
        _cnt().alias("items"),
        F.count_distinct("item_id").alias("distinct_items"),
        F.count_distinct("driver_id").alias("drivers"),
    )


def weekly_service_drift(valid: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Mean minutes per area and week, against the same area's previous week."""
    weekly = valid.groupBy(
        "area", week_start(local_date("completed_at", s.utc_offset_hours)).alias("week_start")
    ).agg(_cnt().alias("rows"), F.avg(F.col("service_minutes").cast("double")).alias("mean_minutes"))
    prev = weekly.select(
        F.col("area").alias("_p_area"),
        F.date_add("week_start", 7).alias("_p_week"),
        F.col("mean_minutes").alias("prev_mean"),
    )
    out = weekly.join(
        prev, (weekly["area"] == prev["_p_area"]) & (weekly["week_start"] == prev["_p_week"]), "left"
    ).drop("_p_area", "_p_week")
    return out.withColumn(
        "change_pct", F.try_divide(100.0 * (F.col("mean_minutes") - F.col("prev_mean")), F.col("prev_mean"))
    )


def item_quality_checks(items: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Rows failing each data-quality check and their share of all rows.

    One pass counts all checks but the repeated rows; only item ids are dealt out to find those.
    """
    a, c, f = F.col("box_assigned_at"), F.col("delivery_completed_at"), F.col("delivery_failed_at")
    sector, status, rtype = F.col("sector_code"), F.col("status"), F.col("route_type")
    day = F.make_dt_interval(F.lit(1))
    checks = [(f"null_{col}", F.col(col).isNull()) for col in ITEM_CHECK_COLUMNS] + [
        ("noncanonical_status", status.isNotNull() & ~status.isin(list(STATUSES))),
        ("noncanonical_route_type", rtype.isNotNull() & ~rtype.isin(list(ROUTE_TYPES))),
        ("sector_digits_only", sector.rlike("^[0-9]+$")),
        ("sector_untrimmed", sector.rlike(r"^\s|\s$")),
        ("sector_over_20_chars", F.length(sector) > 20),
        ("completed_before_assigned", c < a),
        ("completed_after_as_of", c > ntz_literal(s.as_of)),
        ("completed_over_24h_after_assigned", (c - a) > day),
        ("complete_without_time", (status == s.completed_status) & c.isNull()),
        ("completed_and_failed", c.isNotNull() & f.isNotNull()),
    ]
    aggs = [_cnt().alias("_n")] + [
        F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_c{i}") for i, (_, cond) in enumerate(checks)
    ]
    ids = dealt_by(items.select("item_id"), "item_id").agg(F.count_distinct("item_id").alias("_ids"))
    counts = items.agg(*aggs).crossJoin(ids)
    names = [n for n, _ in checks]
    entries = [F.struct(F.lit(n).alias("check"), F.col(f"_c{i}").alias("rows")) for i, n in enumerate(names[:8])]
    entries.append(F.struct(F.lit("repeated_row").alias("check"), (F.col("_n") - F.col("_ids")).alias("rows")))
    entries += [F.struct(F.lit(n).alias("check"), F.col(f"_c{i}").alias("rows")) for i, n in enumerate(names) if i >= 8]
    return counts.select("_n", F.inline(F.array(*entries))).select(
        "check", "rows", F.try_divide(F.col("rows"), F.col("_n")).alias("share")
    )


def late_and_anomalous_completions(items: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Rows completed before assignment, after the run time, or more than a day late."""
    a, c = F.col("box_assigned_at"), F.col("delivery_completed_at")
    reason = (
        F.when(c < a, "before_assignment")
        .when(c > ntz_literal(s.as_of), "after_as_of")
        .when((c - a) > F.make_dt_interval(F.lit(1)), "over_24h")
    )
    return (
        items.where(a.isNotNull() & c.isNotNull())
        .select("item_id", "route_id", "box_assigned_at", "delivery_completed_at",
                elapsed_minutes("box_assigned_at", "delivery_completed_at").alias("lag_minutes"),
                reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def duplicate_item_report(items: DataFrame) -> DataFrame:
    """Item ids stored more than once, with the number of copies and whether they agree."""
    whole = F.struct(*[F.col(c) for c in items.columns])
    return (
        items.groupBy("item_id")
        .agg(_cnt().alias("copies"), F.count_distinct(whole).alias("_variants"))
        .where(F.col("copies") > 1)
        .select("item_id", "copies", (F.col("_variants") == 1).alias("identical"))
    )


def run_metric_trend(history: DataFrame, regression_pct: float = 10.0) -> DataFrame:
    """Test RMSE of each model's runs in version order, flagged when >10% worse than before."""
    runs = history.where(F.col("metrics").isNotNull()).select(
        "model_name", "model_version", "recorded_at", F.col("metrics.test_rmse").alias("test_rmse")
    )
    w = Window.partitionBy("model_name").orderBy("model_version", "recorded_at")
    out = runs.withColumn("prev_test_rmse", F.lag("test_rmse").over(w))
    out = out.withColumn(
        "change_pct", F.try_divide(100.0 * (F.col("test_rmse") - F.col("prev_test_rmse")), F.col("prev_test_rmse"))
    )
    return out.withColumn(
        "regressed", F.when(~F.isnan("change_pct"), F.col("change_pct") > F.lit(regression_pct))
    )


def missing_run_days(history: DataFrame) -> DataFrame:
    """Days between each model's first and last run on which no run was recorded."""
    runs = history.select(
        "model_name", F.to_date(F.substring("model_version", 1, 8), "yyyyMMdd").alias("run_date")
    ).distinct()
    w = Window.partitionBy("model_name").orderBy("run_date")
    gaps = runs.withColumn("_next", F.lead("run_date").over(w)).where(F.datediff("_next", "run_date") > 1)
    days = gaps.select(
        "model_name",
        "run_date",
        F.explode(F.sequence(F.date_add("run_date", 1), F.date_sub("_next", 1))).alias("missing_date"),
    )
    return days.select(
        "model_name", "missing_date", F.datediff("missing_date", "run_date").cast("int").alias("days_since_previous_run")
    )


def approx_service_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per area: exact rows and approximate p25, p50, p75, p90 in one pass."""
    q = F.percentile_approx(F.col("service_minutes").cast("double"), [0.25, 0.5, 0.75, 0.9], accuracy)
    return valid.groupBy("area").agg(_cnt().alias("rows"), q.alias("_q")).select(
        "area", "rows",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"), F.col("_q")[3].alias("p90"),
    )


def approx_distinct_drivers_per_area_day(items: DataFrame, s: Settings = DEFAULT, rsd: float = 0.01) -> DataFrame:
    """Exact items and HyperLogLog++ estimates of distinct drivers per area and work day."""
    rows = items.where(F.col("box_assigned_at").isNotNull() & F.col("driver_id").isNotNull())
    return rows.groupBy(
        area_from_sector("sector_code").alias("area"), local_date("box_assigned_at", s.utc_offset_hours).alias("work_date")
    ).agg(_cnt().alias("items"), F.approx_count_distinct("driver_id", rsd).alias("drivers"))


# Reference SQL (DuckDB). ``valid`` is the view of range-valid extracted rows.
AREA_HOUR_SERVICE_PROFILE_SQL = """
SELECT area, weekday, hour, count(*) AS rows, avg(service_minutes) AS mean_minutes,
       quantile_cont(service_minutes, 0.5) AS median_minutes, quantile_cont(service_minutes, 0.9) AS p90_minutes,
       count(*) / sum(count(*)) OVER (PARTITION BY area) AS share_of_area
FROM valid GROUP BY area, weekday, hour
"""

ROUTE_DAY_SUMMARY_SQL = """
SELECT route_id, min(CAST(box_assigned_at + INTERVAL 9 HOUR AS DATE)) AS work_date,
       count(DISTINCT driver_id) AS drivers, count(*) AS items,
       count(*) FILTER (WHERE status = 'DELIVERY_COMPLETE' AND delivery_completed_at IS NOT NULL) AS completed,
       count(*) FILTER (WHERE status = 'DELIVERY_FAILED') AS failed,
       min(delivery_completed_at) FILTER (WHERE status = 'DELIVERY_COMPLETE') AS first_completed_at,
       max(delivery_completed_at) FILTER (WHERE status = 'DELIVERY_COMPLETE') AS last_completed_at,
       CAST((epoch_us(max(delivery_completed_at) FILTER (WHERE status = 'DELIVERY_COMPLETE'))
             - epoch_us(min(delivery_completed_at) FILTER (WHERE status = 'DELIVERY_COMPLETE'))) // 60000000 AS BIGINT) AS span_minutes
FROM delivery_items WHERE route_id IS NOT NULL GROUP BY route_id
"""

FAILURE_RATE_BY_AREA_HOUR_SQL = """
WITH r AS (
  SELECT regexp_replace(sector_code, '[0-9]', '', 'g') AS area,
         CASE WHEN status = 'DELIVERY_FAILED' THEN delivery_failed_at
              WHEN status = 'DELIVERY_COMPLETE' THEN delivery_completed_at END AS outcome_at,
         status = 'DELIVERY_FAILED' AS failed
  FROM delivery_items WHERE box_assigned_at >= TIMESTAMP '2026-08-03 03:00:00'
)
SELECT area, CAST(hour(outcome_at + INTERVAL 9 HOUR) AS INTEGER) AS hour, count(*) AS attempts,
       count(*) FILTER (WHERE failed) AS failures, count(*) FILTER (WHERE failed) / count(*) AS failure_rate
FROM r WHERE outcome_at IS NOT NULL GROUP BY 1, 2
"""

SECTOR_DAILY_VOLUME_TOP_SQL = """
WITH c AS (
  SELECT CAST(box_assigned_at + INTERVAL 9 HOUR AS DATE) AS work_date, sector_code, count(*) AS items
  FROM delivery_items WHERE box_assigned_at IS NOT NULL AND sector_code IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY work_date ORDER BY items DESC, sector_code) AS rank,
         items / sum(items) OVER (PARTITION BY work_date) AS share FROM c
)
SELECT work_date, CAST(rank AS INTEGER) AS rank, sector_code, items, share FROM r WHERE rank <= 5
"""

DAILY_STATUS_COUNTS_SQL = """
SELECT CAST(box_assigned_at + INTERVAL 9 HOUR AS DATE) AS work_date, status, count(*) AS items,
       count(DISTINCT item_id) AS distinct_items, count(DISTINCT driver_id) AS drivers
FROM delivery_items GROUP BY 1, 2
"""

WEEKLY_SERVICE_DRIFT_SQL = """
WITH w AS (
  SELECT area, CAST(date_trunc('week', CAST(completed_at + INTERVAL 9 HOUR AS DATE)) AS DATE) AS week_start,
         count(*) AS rows, avg(service_minutes) AS mean_minutes
  FROM valid GROUP BY 1, 2
)
SELECT w.area, w.week_start, w.rows, w.mean_minutes, p.mean_minutes AS prev_mean,
       100 * (w.mean_minutes - p.mean_minutes) / p.mean_minutes AS change_pct
FROM w LEFT JOIN w p ON p.area = w.area AND p.week_start = w.week_start - INTERVAL 7 DAY
"""

LATE_AND_ANOMALOUS_COMPLETIONS_SQL = """
WITH r AS (
  SELECT item_id, route_id, box_assigned_at, delivery_completed_at,
         CAST(trunc((epoch_us(delivery_completed_at) - epoch_us(box_assigned_at)) / 60000000) AS BIGINT) AS lag_minutes,
         CASE WHEN delivery_completed_at < box_assigned_at THEN 'before_assignment'
              WHEN delivery_completed_at > TIMESTAMP '2026-11-01 03:00:00' THEN 'after_as_of'
              WHEN delivery_completed_at - box_assigned_at > INTERVAL 1 DAY THEN 'over_24h' END AS reason
  FROM delivery_items WHERE box_assigned_at IS NOT NULL AND delivery_completed_at IS NOT NULL
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

DUPLICATE_ITEM_REPORT_SQL = """
SELECT item_id, count(*) AS copies,
       count(DISTINCT (driver_id, route_id, sector_code, route_type, status, box_assigned_at,
                       delivery_completed_at, delivery_failed_at)) = 1 AS identical
FROM delivery_items GROUP BY item_id HAVING count(*) > 1
"""

RUN_METRIC_TREND_SQL = """
WITH r AS (
  SELECT model_name, model_version, recorded_at, metrics.test_rmse AS test_rmse,
         lag(metrics.test_rmse) OVER (PARTITION BY model_name ORDER BY model_version, recorded_at) AS prev_test_rmse
  FROM run_history WHERE metrics IS NOT NULL
)
SELECT *, 100 * (test_rmse - prev_test_rmse) / prev_test_rmse AS change_pct,
       CASE WHEN isnan(100 * (test_rmse - prev_test_rmse) / prev_test_rmse) THEN NULL
            ELSE 100 * (test_rmse - prev_test_rmse) / prev_test_rmse > 10 END AS regressed
FROM r
"""

MISSING_RUN_DAYS_SQL = """
WITH d AS (SELECT DISTINCT model_name, strptime(substr(model_version, 1, 8), '%Y%m%d')::DATE AS run_date FROM run_history),
span AS (SELECT model_name, min(run_date) AS lo, max(run_date) AS hi FROM d GROUP BY 1),
days AS (SELECT model_name, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM span)
SELECT x.model_name, x.day AS missing_date,
       CAST(x.day - (SELECT max(run_date) FROM d WHERE d.model_name = x.model_name AND d.run_date < x.day) AS INTEGER)
         AS days_since_previous_run
FROM days x WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.model_name = x.model_name AND d.run_date = x.day)
"""

LATEST_RUN_PER_MODEL_SQL = """
SELECT model_name, model_version, trained_at_kst, storage_root, model_key, metadata_key, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY recorded_at DESC, model_version DESC) AS rn
  FROM run_history) WHERE rn = 1
"""


def route_gap_outliers(gaps: DataFrame, factor: float = 3.0, min_stops: int = 5) -> DataFrame:
    """Timed stops whose gap exceeds ``factor`` times their route's median gap.

    Such gaps are usually a missed scan or a break rather than service time; listing them
    shows how much of what the range filter drops is explained by a few routes. Routes
    with fewer than ``min_stops`` timed stops have no stable median and are skipped.
    NULL routes form one route, as in extraction; it may hold many rows, so its single
    median is sent to them and they are not gathered. The per-route median is an exact
    percentile, pre-aggregated in every task before the shuffle.
    """
    gaps = checkpointed(gaps)
    stats = gaps.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("route_stops"),
        F.percentile(F.col("service_minutes").cast("double"), F.lit(0.5)).alias("route_median"),
    ).where(F.col("route_stops") >= min_stops)
    without_route = stats.where(F.col("route_id").isNull()).drop("route_id")
    unrouted = gaps.where(F.col("route_id").isNull()).crossJoin(F.broadcast(without_route))
    joined = gaps.join(stats, "route_id").unionByName(unrouted)
    return joined.where(F.col("service_minutes") > F.lit(factor) * F.col("route_median")).select(
        "route_id", "item_id", "completed_at", "service_minutes", "route_stops", "route_median",
        F.try_divide(F.col("service_minutes").cast("double"), F.col("route_median")).alias("ratio"),
    )


ROUTE_GAP_OUTLIERS_SQL = """
WITH s AS (
  SELECT route_id, count(*) AS route_stops, quantile_cont(service_minutes, 0.5) AS route_median
  FROM extracted GROUP BY route_id HAVING count(*) >= 5
)
SELECT e.route_id, e.item_id, e.completed_at, e.service_minutes, s.route_stops, s.route_median,
       CASE WHEN s.route_median = 0 THEN NULL ELSE e.service_minutes / s.route_median END AS ratio
FROM extracted e JOIN s ON e.route_id IS NOT DISTINCT FROM s.route_id
WHERE e.service_minutes > 3 * s.route_median
"""


ITEM_QUALITY_CHECKS_SQL = """
WITH c AS (
  SELECT count(*) AS n, count(DISTINCT item_id) AS ids,
    count(*) FILTER (WHERE driver_id IS NULL) AS null_driver_id,
    count(*) FILTER (WHERE route_id IS NULL) AS null_route_id,
    count(*) FILTER (WHERE sector_code IS NULL) AS null_sector_code,
    count(*) FILTER (WHERE route_type IS NULL) AS null_route_type,
    count(*) FILTER (WHERE status IS NULL) AS null_status,
    count(*) FILTER (WHERE box_assigned_at IS NULL) AS null_box_assigned_at,
    count(*) FILTER (WHERE delivery_completed_at IS NULL) AS null_delivery_completed_at,
    count(*) FILTER (WHERE delivery_failed_at IS NULL) AS null_delivery_failed_at,
    count(*) FILTER (WHERE status NOT IN ('DELIVERY_COMPLETE', 'DELIVERY_FAILED', 'RETURNED', 'OUT_FOR_DELIVERY', 'CANCELLED')) AS noncanonical_status,
    count(*) FILTER (WHERE route_type NOT IN ('REGULAR', 'EXPRESS', 'EXCLUDED')) AS noncanonical_route_type,
    count(*) FILTER (WHERE regexp_full_match(sector_code, '[0-9]+')) AS sector_digits_only,
    count(*) FILTER (WHERE regexp_matches(sector_code, '^\\s|\\s$')) AS sector_untrimmed,
    count(*) FILTER (WHERE length(sector_code) > 20) AS sector_over_20_chars,
    count(*) FILTER (WHERE delivery_completed_at < box_assigned_at) AS completed_before_assigned,
    count(*) FILTER (WHERE delivery_completed_at > TIMESTAMP '2026-11-01 03:00:00') AS completed_after_as_of,
    count(*) FILTER (WHERE delivery_completed_at - box_assigned_at > INTERVAL 1 DAY) AS completed_over_24h_after_assigned,
    count(*) FILTER (WHERE status = 'DELIVERY_COMPLETE' AND delivery_completed_at IS NULL) AS complete_without_time,
    count(*) FILTER (WHERE delivery_completed_at IS NOT NULL AND delivery_failed_at IS NOT NULL) AS completed_and_failed
  FROM delivery_items
)
SELECT k AS "check", v AS rows, v / n AS share FROM (
  UNPIVOT (SELECT *, n - ids AS repeated_row FROM c) ON COLUMNS(* EXCLUDE (n, ids)) INTO NAME k VALUE v
)
"""

DRIVER_SERVICE_TIME_STATS_SQL = """
WITH d AS (
  SELECT driver_id, count(*) AS stops, avg(service_minutes) AS mean_minutes,
         quantile_cont(service_minutes, 0.5) AS median_minutes, count(DISTINCT area) AS areas
  FROM valid_with_driver GROUP BY driver_id
)
SELECT *, CAST(dense_rank() OVER (ORDER BY mean_minutes) AS INTEGER) AS speed_rank FROM d
"""
