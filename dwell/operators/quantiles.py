"""Exact quartiles and quartile labels.

``percentile`` keeps one counter per distinct value in its aggregation buffer and merges
partial buffers across tasks, so it is exact, needs no sort of the rows, and its memory
is bounded by the number of distinct values -- at most twenty whole minutes for
range-valid service gaps, however many rows there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTILE_PROBS = (0.25, 0.5, 0.75)


def quartile_thresholds(df: DataFrame, value: str, count: str | None = None) -> DataFrame:
    """One row: rows, q1, q2, q3 by linear interpolation at position p*(rows-1).

    ``count`` names a column saying how many rows each row stands for.
    """
    times = F.col(count) if count else F.lit(1)
    q = F.percentile(F.col(value).cast("double"), F.array(*[F.lit(p) for p in QUARTILE_PROBS]), times)
    return (
        df.agg((F.sum(count) if count else F.count(F.lit(1))).alias("rows"), q.alias("_q"))
        .select(
            "rows",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("q2"),
            F.col("_q")[2].alias("q3"),
        )
    )


def quartile_label(value: Column, q1: Column, q2: Column, q3: Column) -> Column:
    """'Q1' up to q1, 'Q2' up to q2, 'Q3' up to q3, else 'Q4' (each bound inclusive)."""
    return (
        F.when(value <= q1, "Q1")
        .when(value <= q2, "Q2")
        .when(value <= q3, "Q3")
        .otherwise("Q4")
    )


def with_quartiles(df: DataFrame, value: str, count: str | None = None) -> DataFrame:
    """Attach q1, q2, q3 and the quartile label of ``value`` to every row.

    The one-row threshold table is joined to every row; a one-row side is always
    broadcast, so the rows are not shuffled.
    """
    th = quartile_thresholds(df, value, count).drop("rows")
    out = df.crossJoin(F.broadcast(th))
    return out.withColumn(
        "quartile", quartile_label(F.col(value), F.col("q1"), F.col("q2"), F.col("q3"))
    )
