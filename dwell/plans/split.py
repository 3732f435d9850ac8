"""Chronological split and train-only target encoding.

The cleaned rows carry a gapless position in time order. The first floor(n*0.7) rows
train, the next up to floor(n*0.8) validate and the rest test; the products are binary
doubles (n = 90 gives 62 and 72). Equal times may straddle a cut, as with any row-count
split. The row count is the only value brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.operators.encoding import attach_means, mean_lookups
from dwell.operators.metrics import regression_metrics
from dwell.settings import DEFAULT, Settings
from dwell.workspace import stored_rows

SPLITS = ("train", "valid", "test")

ENCODED_COLUMNS = (
    "position", "item_id", "area", "completed_at", "weekday", "hour", "time_block",
    "service_minutes", "split", "encoded_mean", "area_block_mean", "area_mean", "block_mean",
)


class EmptySplitError(ValueError):
    """A chronological split left train, valid or test without rows."""


def split_bounds(n: int, s: Settings = DEFAULT) -> tuple[int, int]:
    """(train_end, valid_end) as int(n * fraction) in binary floating point."""
    train_end, valid_end = int(n * s.train_fraction), int(n * s.valid_fraction)
    sizes = (train_end, valid_end - train_end, n - valid_end)
    if min(sizes) <= 0:
        without = " and ".join(name for name, size in zip(SPLITS, sizes) if size <= 0)
        raise EmptySplitError(f"{n} cleaned rows leave nothing for {without}: {dict(zip(SPLITS, sizes))}")
    return train_end, valid_end


def assign_split(cleaned: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Label each positioned row train, valid or test; fails when a split would be empty."""
    train_end, valid_end = split_bounds(cleaned.count(), s)
    split = (
        F.when(F.col("position") < train_end, "train")
        .when(F.col("position") < valid_end, "valid")
        .otherwise("test")
    )
    return cleaned.withColumn("split", split)


def split_and_encode(cleaned: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Split rows with the four train-only means and the encoded mean attached.

    The cleaned rows are stored first: the count, the train means and the encoded
    rows all read them, and storing cuts the extraction lineage so a lost
    executor re-reads the written rows instead of re-running the extraction.
    """
    rows = assign_split(stored_rows(cleaned, "cleaned"), s)
    lookups = mean_lookups(rows.where(F.col("split") == "train"))
    return attach_means(rows, lookups).select(*ENCODED_COLUMNS, "level")


def encoded_columns(encoded: DataFrame) -> DataFrame:
    return encoded.select(*ENCODED_COLUMNS)


def target_mean_lookups(encoded: DataFrame) -> DataFrame:
    """The four lookup tables of the encoding, as one table with a level column."""
    return mean_lookups(encoded.where(F.col("split") == "train"))


def split_summary(encoded: DataFrame) -> DataFrame:
    """Rows and first and last completion time of each split."""
    return encoded.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("completed_at").alias("min_completed_at"),
        F.max("completed_at").alias("max_completed_at"),
    )


def encoding_fallback_levels(encoded: DataFrame) -> DataFrame:
    """Rows and mean encoded value per split and fallback level."""
    return encoded.groupBy("split", "level").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("encoded_mean").alias("mean_encoded")
    )


def baseline_metrics_by_split(encoded: DataFrame) -> DataFrame:
    """The encoded mean scored as a prediction on each split: the model-free baseline."""
    return regression_metrics(encoded, "service_minutes", "encoded_mean")


# Reference SQL (DuckDB) over the view ``cleaned`` (rows of clean_training_rows).
SPLIT_AND_ENCODE_SQL = """
WITH n AS (SELECT count(*) AS n FROM cleaned),
rows AS (
  SELECT c.*, CASE WHEN position < CAST(floor(n * CAST(0.7 AS DOUBLE)) AS BIGINT) THEN 'train'
                   WHEN position < CAST(floor(n * CAST(0.8 AS DOUBLE)) AS BIGINT) THEN 'valid'
                   ELSE 'test' END AS split
  FROM cleaned c, n
),
ab AS (SELECT area, time_block, avg(service_minutes) AS m FROM rows WHERE split = 'train' GROUP BY ALL),
a AS (SELECT area, avg(service_minutes) AS m FROM rows WHERE split = 'train' GROUP BY ALL),
b AS (SELECT time_block, avg(service_minutes) AS m FROM rows WHERE split = 'train' GROUP BY ALL),
g AS (SELECT avg(service_minutes) AS m FROM rows WHERE split = 'train')
SELECT r.position, r.item_id, r.area, r.completed_at, r.weekday, r.hour, r.time_block,
       r.service_minutes, r.split, coalesce(ab.m, a.m, b.m, g.m) AS encoded_mean,
       ab.m AS area_block_mean, a.m AS area_mean, b.m AS block_mean
FROM rows r
LEFT JOIN ab ON r.area = ab.area AND r.time_block = ab.time_block
LEFT JOIN a ON r.area = a.area
LEFT JOIN b ON r.time_block = b.time_block
CROSS JOIN g
"""

BASELINE_METRICS_SQL = """
SELECT split, count(*) AS rows,
       sqrt(avg((service_minutes - encoded_mean) ^ 2)) AS rmse,
       avg(abs(service_minutes - encoded_mean)) AS mae,
       100 * avg(abs(service_minutes - encoded_mean) / greatest(abs(service_minutes), 2.220446049250313e-16)) AS mape,
       CASE WHEN count(*) < 2 THEN 'NaN'::DOUBLE
            WHEN var_pop(service_minutes) = 0 THEN
                 CASE WHEN sum((service_minutes - encoded_mean) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((service_minutes - encoded_mean) ^ 2) / (count(*) * var_pop(service_minutes)) END AS r2,
       100 * avg(CASE WHEN 100 * abs(service_minutes - encoded_mean) / service_minutes <= 10 THEN 1.0 ELSE 0.0 END) AS under_10,
       100 * avg(CASE WHEN 100 * abs(service_minutes - encoded_mean) / service_minutes <= 30 THEN 1.0 ELSE 0.0 END) AS under_30
FROM encoded GROUP BY split
"""

# Reference SQL (DuckDB) over the view ``encoded`` (rows of split_and_encode).
SPLIT_SUMMARY_SQL = """
SELECT split, count(*) AS rows, min(completed_at) AS min_completed_at, max(completed_at) AS max_completed_at
FROM encoded GROUP BY split
"""

TARGET_MEAN_LOOKUPS_SQL = """
SELECT CASE GROUPING(area, time_block) WHEN 0 THEN 'area_block' WHEN 1 THEN 'area' WHEN 2 THEN 'block'
            ELSE 'global' END AS level,
       area, time_block, count(*) AS rows, avg(service_minutes) AS mean
FROM encoded WHERE split = 'train' GROUP BY CUBE (area, time_block)
"""

ENCODING_FALLBACK_LEVELS_SQL = """
SELECT split,
       CASE WHEN area_block_mean IS NOT NULL THEN 'area_block' WHEN area_mean IS NOT NULL THEN 'area'
            WHEN block_mean IS NOT NULL THEN 'block' ELSE 'global' END AS level,
       count(*) AS rows, avg(encoded_mean) AS mean_encoded
FROM encoded GROUP BY 1, 2
"""

CATEGORY_VOCABULARY_SQL = """
SELECT 'area' AS feature, area AS value, count(*) AS train_rows,
       CAST(row_number() OVER (ORDER BY area) - 1 AS INTEGER) AS code
FROM encoded WHERE split = 'train' GROUP BY area
UNION ALL
SELECT 'weekday', CAST(weekday AS VARCHAR), count(*), CAST(row_number() OVER (ORDER BY weekday) - 1 AS INTEGER)
FROM encoded WHERE split = 'train' GROUP BY weekday
UNION ALL
SELECT 'hour', CAST(hour AS VARCHAR), count(*), CAST(row_number() OVER (ORDER BY hour) - 1 AS INTEGER)
FROM encoded WHERE split = 'train' GROUP BY hour
"""
