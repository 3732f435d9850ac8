"""Cleaning of extracted service gaps for training.

Stages, each counted by the funnel reports:

1. ``drop_missing``: completion time, area, weekday, hour and target all present (an
   empty area is an area);
2. ``valid_range``: 0 < target <= 20, local hour in the operating hours, weekday 0-6;
3. ``quartile_trim``: q1 < target <= q3 with exact quartiles over stage-2 rows.

Kept rows get their quartile label, hour-block label and a gapless position in
(completed_at, item_id) order, which the chronological split cuts. The same rules apply
to the text-typed legacy export once its values are parsed; malformed times and numbers
count as missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwell.functions import epoch_minutes, parse_number, parse_timestamp_utc
from dwell.operators.quantiles import quartile_thresholds, with_quartiles
from dwell.operators.sequence import global_position
from dwell.settings import DEFAULT, REQUIRED_COLUMNS, Settings
from dwell.workspace import checkpointed, stored_rows

STAGES = ("input", "drop_missing", "valid_range", "quartile_trim")

EXPORT_COLUMNS = {
    "timestamp_delivery_complete": "completed_at",
    "target_minutes": "service_minutes",
}


def input_contract_report(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per required column: present, input rows, and non-NULL rows (NULL when absent).

    One aggregate pass counts every present column at once.
    """
    present = [c for c in required if c in df.columns]
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(required) if c in present
    ]
    counts = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(c in present).alias("present"),
            F.col("_rows").alias("rows"),
            (F.col(f"_nn_{i}") if c in present else F.lit(None).cast("long")).alias("non_null_rows"),
        )
        for i, c in enumerate(required)
    ]
    return counts.select(F.inline(F.array(*entries)))


def _require_rows(df: DataFrame, s: Settings) -> None:
    if df.isEmpty():
        raise ValueError(f"Cleaning got no service gaps for the run as of {s.as_of} UTC")


def validate_extract(df: DataFrame, s: Settings = DEFAULT, required: Sequence[str] = REQUIRED_COLUMNS) -> None:
    """Fail on an empty input, then on absent required columns, naming all of them."""
    _require_rows(df, s)
    absent = [c for c in required if c not in df.columns]
    if absent:
        raise ValueError(f"Cleaning needs {', '.join(absent)}; the input has only {', '.join(df.columns)}")


def _check_columns(df: DataFrame, s: Settings) -> None:
    """Column check without running the input; an empty input still reports emptiness first."""
    if any(c not in df.columns for c in REQUIRED_COLUMNS):
        validate_extract(df, s)


def _materialize(flagged: DataFrame, s: Settings) -> DataFrame:
    """Store the flagged rows once; the trim, its quartiles and the positions all read
    them, so the extraction behind them runs one time. Fails on an empty input."""
    rows = stored_rows(flagged, "gaps")
    _require_rows(rows, s)
    return rows


def _stage_flags(df: DataFrame, s: Settings) -> DataFrame:
    """Add ``_present`` and ``_in_range`` to rows carrying parsed ``_t``/``_wd``/``_hr``/``_y``."""
    y, wd, hr = F.col("_y").cast("double"), F.col("_wd").cast("double"), F.col("_hr").cast("double")
    in_range = (
        F.col("_present")
        & y.isNotNull()
        & wd.isNotNull()
        & hr.isNotNull()
        & ~F.isnan(y)
        & ~F.isnan(wd)
        & (y > F.lit(s.target_min_exclusive))
        & (y <= F.lit(s.target_max_inclusive))
        & hr.isin([float(h) for h in s.allowed_hours])
        & wd.between(0.0, 6.0)
    )
    return df.withColumn("_in_range", F.coalesce(in_range, F.lit(False)))


def standardize_extract(df: DataFrame) -> DataFrame:
    """Typed extract rows: parsed fields are the columns themselves (text is parsed)."""
    def num(c: str):
        if isinstance(df.schema[c].dataType, T.StringType):
            return parse_number(c)
        return F.col(c)

    if isinstance(df.schema["completed_at"].dataType, T.StringType):
        t = parse_timestamp_utc("completed_at")
    else:
        t = F.col("completed_at").cast("timestamp_ntz")
    out = df.withColumns({"_t": t, "_wd": num("weekday"), "_hr": num("hour"), "_y": num("service_minutes")})
    present = (
        F.col("_t").isNotNull()
        & F.col("area").isNotNull()
        & F.col("weekday").isNotNull()
        & F.col("hour").isNotNull()
        & F.col("service_minutes").isNotNull()
    )
    return out.withColumn("_present", present)


def standardize_export(exports: DataFrame) -> DataFrame:
    """Legacy export rows: trimmed text parsed into time and numbers.

    A value that is NULL as text is missing at the first stage; a time that does not
    parse is missing too. Numbers that do not parse fail the range stage.
    """
    out = exports.withColumns(
        {
            "_t": parse_timestamp_utc("timestamp_delivery_complete"),
            "_wd": parse_number("weekday"),
            "_hr": parse_number("hour"),
            "_y": parse_number("target_minutes"),
        }
    )
    present = (
        F.col("_t").isNotNull()
        & F.col("area").isNotNull()
        & F.col("weekday").isNotNull()
        & F.col("hour").isNotNull()
        & F.col("target_minutes").isNotNull()
    )
    return out.withColumn("_present", present)


def _finish(kept: DataFrame, time_blocks: DataFrame, route_col: str, target_type: str) -> DataFrame:
    """Integer weekday and hour, hour-block label and gapless position of kept rows."""
    blocks = F.broadcast(time_blocks.select(F.col("hour").alias("_hb"), F.col("block_label").alias("time_block")))
    rows = kept.select(
        "item_id",
        "area",
        route_col,
        F.col("_t").alias("completed_at"),
        F.col("_wd").cast("double").cast("int").alias("weekday"),
        F.col("_hr").cast("double").cast("int").alias("hour"),
        F.col("_y").cast(target_type).alias("service_minutes"),
        "quartile",
    )
    rows = rows.join(blocks, rows["hour"] == blocks["_hb"], "left").drop("_hb")
    return global_position(rows, order=["completed_at", "item_id"], bucket=epoch_minutes("completed_at"))


def _trim(flagged: DataFrame, s: Settings) -> DataFrame:
    valid = flagged.where("_in_range")
    labelled = with_quartiles(valid, "_y")
    return labelled.where(F.col("quartile").isin(list(s.quartiles_kept)))


def stored_extract(extracted: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Every extracted row with parsed fields and the stages it passes, stored once."""
    _check_columns(extracted, s)
    return _materialize(_stage_flags(standardize_extract(extracted), s), s)


def clean_training_rows(extracted: DataFrame, time_blocks: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Cleaned, trimmed, labelled and positioned gaps, ready for the chronological split."""
    return clean_stored_extract(stored_extract(extracted, s), time_blocks, s)


def clean_stored_extract(flagged: DataFrame, time_blocks: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """``clean_training_rows`` for callers that also count the rows of ``stored_extract``."""
    target_type = "double" if isinstance(flagged.schema["service_minutes"].dataType, (T.StringType, T.FloatType, T.DoubleType)) else "long"
    out = _finish(_trim(flagged, s), time_blocks, "route_id", target_type)
    return out.select(
        "item_id", "area", "route_id", "completed_at", "weekday", "hour", "service_minutes",
        "quartile", "time_block", "position",
    )


def clean_exported_gaps(exports: DataFrame, time_blocks: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """The legacy export cleaned by the same rules; service_minutes stays a double."""
    _check_columns(exports.withColumnsRenamed(EXPORT_COLUMNS), s)
    flagged = _materialize(_stage_flags(standardize_export(exports), s), s)
    out = _finish(_trim(flagged, s), time_blocks, "shipping_container_id", "double")
    return out.select(
        "item_id", "area", "shipping_container_id", "completed_at", "weekday", "hour", "service_minutes",
        "quartile", "time_block", "position",
    )


def range_valid_rows(extracted: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Rows surviving the missing-value and range stages (no trim), typed as extracted."""
    flagged = _stage_flags(standardize_extract(extracted), s)
    return flagged.where("_in_range").drop("_t", "_wd", "_hr", "_y", "_present", "_in_range")


def _target_counts(flagged: DataFrame) -> DataFrame:
    """Rows per stage reached and, in range, per target value: stored, so that quartiles and
    counts both come from this small table and the input is read once."""
    target = F.when(F.col("_in_range"), F.col("_y").cast("double"))
    return flagged.groupBy("_present", "_in_range", target.alias("_y")).agg(F.count(F.lit(1)).alias("_n")).transform(checkpointed)


def _funnel(flagged: DataFrame) -> DataFrame:
    counted = with_quartiles(_target_counts(flagged), "_y", "_n")
    trimmed = F.col("_in_range") & (F.col("_y") > F.col("q1")) & (F.col("_y") <= F.col("q3"))
    reached = [F.lit(True), F.col("_present"), F.col("_in_range"), trimmed]
    counts = counted.agg(*[F.coalesce(F.sum(F.when(r, F.col("_n"))), F.lit(0)).alias(f"c{i}") for i, r in enumerate(reached)])
    entries = [
        F.struct(
            F.lit(name).alias("stage"),
            F.lit(i + 1).alias("stage_order"),
            F.col(f"c{max(i - 1, 0)}").alias("rows_before"),
            F.col(f"c{i}").alias("rows_after"),
        )
        for i, name in enumerate(STAGES)
    ]
    return counts.select(F.inline(F.array(*entries)))


def cleaning_funnel(extracted: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Rows before and after each cumulative cleaning stage of extracted gaps."""
    return _funnel(_stage_flags(standardize_extract(extracted), s))


def export_cleaning_funnel(exports: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Rows before and after each cumulative cleaning stage of the legacy export."""
    return _funnel(_stage_flags(standardize_export(exports), s))


def quarantine_export_rows(exports: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Every export row dropped before the trim, raw columns unchanged, with its first reason."""
    flagged = _stage_flags(standardize_export(exports), s)
    y, wd, hr = F.col("_y"), F.col("_wd"), F.col("_hr")
    reason = (
        F.when(F.col("_t").isNull(), "missing_time")
        .when(F.col("area").isNull(), "missing_area")
        .when(wd.isNull(), "missing_weekday")
        .when(hr.isNull(), "missing_hour")
        .when(y.isNull(), "missing_target")
        .when(~((y > F.lit(s.target_min_exclusive)) & (y <= F.lit(s.target_max_inclusive))), "target_out_of_range")
        .when(~hr.isin([float(h) for h in s.allowed_hours]), "hour_out_of_range")
        .when(~wd.between(0.0, 6.0), "weekday_out_of_range")
    )
    return flagged.where(~F.col("_in_range")).select(
        "item_id", "area", "shipping_container_id", "timestamp_delivery_complete", "weekday", "hour",
        "target_minutes", reason.alias("reason"),
    )


def target_quartiles(extracted: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Rows and exact quartiles of range-valid service minutes, with the spread q3 - q1."""
    flagged = _stage_flags(standardize_extract(extracted), s).where("_in_range")
    return quartile_thresholds(flagged, "_y").withColumn("iqr", F.col("q3") - F.col("q1"))


def quartile_labels(extracted: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Range-valid rows per quartile label, with the least and greatest minutes of each."""
    counts = _target_counts(_stage_flags(standardize_extract(extracted), s)).where("_in_range")
    return (
        with_quartiles(counts, "_y", "_n")
        .groupBy("quartile")
        .agg(
            F.sum("_n").alias("rows"),
            F.min("_y").cast("long").alias("min_minutes"),
            F.max("_y").cast("long").alias("max_minutes"),
        )
    )


# Reference SQL (DuckDB) over the view ``extracted`` (rows of service_time_extract).
RANGE_VALID_SQL = """
SELECT * FROM extracted
WHERE completed_at IS NOT NULL AND area IS NOT NULL AND weekday IS NOT NULL AND hour IS NOT NULL
  AND service_minutes IS NOT NULL AND service_minutes > 0 AND service_minutes <= 20
  AND hour IN (16, 17, 18, 19, 20, 21, 22, 23, 0, 1, 2, 3) AND weekday BETWEEN 0 AND 6
"""

CLEAN_TRAINING_ROWS_SQL = f"""
WITH valid AS ({RANGE_VALID_SQL}),
q AS (SELECT quantile_cont(service_minutes, 0.25) AS q1, quantile_cont(service_minutes, 0.5) AS q2,
             quantile_cont(service_minutes, 0.75) AS q3 FROM valid)
SELECT v.item_id, v.area, v.route_id, v.completed_at, v.weekday, v.hour, v.service_minutes,
       CASE WHEN v.service_minutes <= q.q2 THEN 'Q2' ELSE 'Q3' END AS quartile,
       tb.block_label AS time_block,
       row_number() OVER (ORDER BY v.completed_at, v.item_id) - 1 AS position
FROM valid v CROSS JOIN q LEFT JOIN time_blocks tb ON tb.hour = v.hour
WHERE v.service_minutes > q.q1 AND v.service_minutes <= q.q3
"""

TARGET_QUARTILES_SQL = f"""
SELECT count(*) AS rows, quantile_cont(service_minutes, 0.25) AS q1,
       quantile_cont(service_minutes, 0.5) AS q2, quantile_cont(service_minutes, 0.75) AS q3,
       quantile_cont(service_minutes, 0.75) - quantile_cont(service_minutes, 0.25) AS iqr
FROM ({RANGE_VALID_SQL})
"""

CLEANING_FUNNEL_SQL = f"""
WITH q AS (SELECT quantile_cont(service_minutes, 0.25) AS q1, quantile_cont(service_minutes, 0.75) AS q3
           FROM ({RANGE_VALID_SQL})),
c AS (
  SELECT (SELECT count(*) FROM extracted) AS c0,
         (SELECT count(*) FROM extracted WHERE completed_at IS NOT NULL AND area IS NOT NULL
            AND weekday IS NOT NULL AND hour IS NOT NULL AND service_minutes IS NOT NULL) AS c1,
         (SELECT count(*) FROM ({RANGE_VALID_SQL})) AS c2,
         (SELECT count(*) FROM ({RANGE_VALID_SQL}) v, q WHERE v.service_minutes > q.q1 AND v.service_minutes <= q.q3) AS c3
)
SELECT 'input' AS stage, 1 AS stage_order, c0 AS rows_before, c0 AS rows_after FROM c
UNION ALL SELECT 'drop_missing', 2, c0, c1 FROM c
UNION ALL SELECT 'valid_range', 3, c1, c2 FROM c
UNION ALL SELECT 'quartile_trim', 4, c2, c3 FROM c
"""

QUARTILE_LABELS_SQL = f"""
WITH v AS ({RANGE_VALID_SQL}),
q AS (SELECT quantile_cont(service_minutes, 0.25) AS q1, quantile_cont(service_minutes, 0.5) AS q2,
             quantile_cont(service_minutes, 0.75) AS q3 FROM v)
SELECT CASE WHEN service_minutes <= q1 THEN 'Q1' WHEN service_minutes <= q2 THEN 'Q2'
            WHEN service_minutes <= q3 THEN 'Q3' ELSE 'Q4' END AS quartile,
       count(*) AS rows, min(service_minutes) AS min_minutes, max(service_minutes) AS max_minutes
FROM v, q GROUP BY 1
"""

# Parsing rules of the legacy export, stated in DuckDB over the view ``service_gap_exports``.
_EXPORT_PARSED_SQL = r"""
SELECT *,
  CASE WHEN regexp_full_match(trim(timestamp_delivery_complete),
         '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?([+-][0-9]{2}:[0-9]{2})?')
       THEN try_cast(replace(substr(trim(timestamp_delivery_complete), 1, 19), 'T', ' ') ||
                     coalesce(regexp_extract(trim(timestamp_delivery_complete), '(\.[0-9]{1,6})', 1), '') AS TIMESTAMP)
            - (CASE WHEN regexp_matches(trim(timestamp_delivery_complete), '[+-][0-9]{2}:[0-9]{2}$')
                    THEN (CASE WHEN substr(trim(timestamp_delivery_complete), -6, 1) = '-' THEN -1 ELSE 1 END)
                         * (CAST(substr(trim(timestamp_delivery_complete), -5, 2) AS INTEGER) * 60
                            + CAST(substr(trim(timestamp_delivery_complete), -2, 2) AS INTEGER))
                    ELSE 0 END) * INTERVAL 1 MINUTE
  END AS t,
  CASE WHEN regexp_full_match(trim(weekday), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(weekday) AS DOUBLE) END AS wd,
  CASE WHEN regexp_full_match(trim(hour), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(hour) AS DOUBLE) END AS hr,
  CASE WHEN regexp_full_match(trim(target_minutes), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(trim(target_minutes) AS DOUBLE) END AS y
FROM service_gap_exports
"""

_EXPORT_VALID_SQL = f"""
SELECT * FROM ({_EXPORT_PARSED_SQL})
WHERE t IS NOT NULL AND area IS NOT NULL AND weekday IS NOT NULL AND hour IS NOT NULL AND target_minutes IS NOT NULL
  AND y > 0 AND y <= 20 AND hr IN (16, 17, 18, 19, 20, 21, 22, 23, 0, 1, 2, 3) AND wd BETWEEN 0 AND 6
"""

CLEAN_EXPORTED_GAPS_SQL = f"""
WITH v AS ({_EXPORT_VALID_SQL}),
q AS (SELECT quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS q2, quantile_cont(y, 0.75) AS q3 FROM v)
SELECT v.item_id, v.area, v.shipping_container_id, v.t AS completed_at, CAST(trunc(v.wd) AS INTEGER) AS weekday,
       CAST(trunc(v.hr) AS INTEGER) AS hour, v.y AS service_minutes,
       CASE WHEN v.y <= q.q2 THEN 'Q2' ELSE 'Q3' END AS quartile, tb.block_label AS time_block,
       row_number() OVER (ORDER BY v.t, v.item_id) - 1 AS position
FROM v CROSS JOIN q LEFT JOIN time_blocks tb ON tb.hour = CAST(trunc(v.hr) AS INTEGER)
WHERE v.y > q.q1 AND v.y <= q.q3
"""

EXPORT_CLEANING_FUNNEL_SQL = f"""
WITH p AS ({_EXPORT_PARSED_SQL}),
q AS (SELECT quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM ({_EXPORT_VALID_SQL})),
c AS (
  SELECT (SELECT count(*) FROM p) AS c0,
         (SELECT count(*) FROM p WHERE t IS NOT NULL AND area IS NOT NULL AND weekday IS NOT NULL
            AND hour IS NOT NULL AND target_minutes IS NOT NULL) AS c1,
         (SELECT count(*) FROM ({_EXPORT_VALID_SQL})) AS c2,
         (SELECT count(*) FROM ({_EXPORT_VALID_SQL}) v, q WHERE v.y > q.q1 AND v.y <= q.q3) AS c3
)
SELECT 'input' AS stage, 1 AS stage_order, c0 AS rows_before, c0 AS rows_after FROM c
UNION ALL SELECT 'drop_missing', 2, c0, c1 FROM c
UNION ALL SELECT 'valid_range', 3, c1, c2 FROM c
UNION ALL SELECT 'quartile_trim', 4, c2, c3 FROM c
"""

QUARANTINE_EXPORT_ROWS_SQL = f"""
SELECT item_id, area, shipping_container_id, timestamp_delivery_complete, weekday, hour, target_minutes,
  CASE WHEN t IS NULL THEN 'missing_time'
       WHEN area IS NULL THEN 'missing_area'
       WHEN wd IS NULL THEN 'missing_weekday'
       WHEN hr IS NULL THEN 'missing_hour'
       WHEN y IS NULL THEN 'missing_target'
       WHEN NOT (y > 0 AND y <= 20) THEN 'target_out_of_range'
       WHEN hr NOT IN (16, 17, 18, 19, 20, 21, 22, 23, 0, 1, 2, 3) THEN 'hour_out_of_range'
       WHEN NOT (wd BETWEEN 0 AND 6) THEN 'weekday_out_of_range' END AS reason
FROM ({_EXPORT_PARSED_SQL})
WHERE NOT (t IS NOT NULL AND area IS NOT NULL AND weekday IS NOT NULL AND hour IS NOT NULL AND target_minutes IS NOT NULL
           AND y > 0 AND y <= 20 AND hr IN (16, 17, 18, 19, 20, 21, 22, 23, 0, 1, 2, 3) AND wd BETWEEN 0 AND 6)
   OR t IS NULL OR wd IS NULL OR hr IS NULL OR y IS NULL
"""

INPUT_CONTRACT_REPORT_SQL = """
SELECT 'completed_at' AS column_name, true AS present, count(*) AS rows, count(completed_at) AS non_null_rows FROM extracted
UNION ALL SELECT 'area', true, count(*), count(area) FROM extracted
UNION ALL SELECT 'weekday', true, count(*), count(weekday) FROM extracted
UNION ALL SELECT 'hour', true, count(*), count(hour) FROM extracted
UNION ALL SELECT 'service_minutes', true, count(*), count(service_minutes) FROM extracted
"""
