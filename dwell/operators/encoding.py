"""Hierarchical mean-target encoding.

Means of the target are learned from training rows only, per (area, time block), per
area, per time block and overall -- the four grouping sets of one ``cube``, computed in
a single pass with partial aggregation. A row takes the most specific mean available:
area-block, else area, else block, else the global mean. Matching is exact and
case-sensitive, and a NULL key matches nothing.

The lookup tables have one row per observed group, so their size follows the number of
areas, not the number of rows. They are computed once and stored; if the stored table is
small it is broadcast, so the rows that get the means are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.workspace import stored_side

LEVELS = ("area_block", "area", "block", "global")


def mean_lookups(train: DataFrame, target: str = "service_minutes") -> DataFrame:
    """level, area, time_block, rows, mean for all four levels, from one ``cube``."""
    cubed = train.cube("area", "time_block").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col(target).cast("double")).alias("mean"),
    )
    level = F.element_at(F.array(*[F.lit(x) for x in LEVELS]), (F.col("_gid") + 1).cast("int"))
    return cubed.select(level.alias("level"), "area", "time_block", "rows", "mean")


def attach_means(rows: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add area_block_mean, area_mean, block_mean, encoded_mean and the level used."""
    lookups = stored_side(lookups)
    ab = lookups.where(F.col("level") == "area_block").select(
        F.col("area").alias("_ab_area"), F.col("time_block").alias("_ab_block"), F.col("mean").alias("area_block_mean")
    )
    a = lookups.where(F.col("level") == "area").select(F.col("area").alias("_a_area"), F.col("mean").alias("area_mean"))
    b = lookups.where(F.col("level") == "block").select(
        F.col("time_block").alias("_b_block"), F.col("mean").alias("block_mean")
    )
    g = lookups.where(F.col("level") == "global").select(F.col("mean").alias("_global_mean"))
    out = (
        rows.join(ab, (rows["area"] == ab["_ab_area"]) & (rows["time_block"] == ab["_ab_block"]), "left")
        .join(a, F.col("area") == F.col("_a_area"), "left")
        .join(b, F.col("time_block") == F.col("_b_block"), "left")
        .crossJoin(F.broadcast(g))
    )
    level = (
        F.when(F.col("area_block_mean").isNotNull(), "area_block")
        .when(F.col("area_mean").isNotNull(), "area")
        .when(F.col("block_mean").isNotNull(), "block")
        .otherwise("global")
    )
    return out.withColumns(
        {
            "encoded_mean": F.coalesce("area_block_mean", "area_mean", "block_mean", "_global_mean"),
            "level": level,
        }
    ).drop("_ab_area", "_ab_block", "_a_area", "_b_block", "_global_mean")
