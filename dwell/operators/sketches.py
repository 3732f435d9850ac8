"""Heavy hitters: keys that hold a given share of all rows, in one bounded-memory pass."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, threshold: float, slack: float) -> DataFrame:
    """Keys holding at least ``threshold`` of all rows, with counts within ``slack`` of all rows.

    Keys under ``threshold - slack`` never appear; keys in between may. NULL is no key, but its
    rows count. Each task keeps a sketch of ``7 / slack`` keys, however many there are; its
    counts are at most half the slack too high and never too low.
    """
    most, tracked = math.ceil(1 / (threshold - slack)), math.ceil(7 / slack)
    top = F.expr(f"approx_top_k(`{key}`, {most}, {tracked}) FILTER (WHERE `{key}` IS NOT NULL)")
    found = df.agg(F.count(F.lit(1)).alias("_n"), top.alias("_top")).select("_n", F.explode("_top").alias("_top"))
    return found.where(F.col("_top.count") >= F.col("_n") * threshold).select(
        F.col("_top.item").alias(key),
        F.col("_top.count").alias("items_estimate"),
        (F.col("_top.count") / F.col("_n")).alias("share_estimate"),
    )
