"""Ordered neighbours within a key, split so that one hot key cannot swamp one task.

A SQL window ``PARTITION BY key ORDER BY t`` sends every row of a key to one task. That is right
for ordinary keys, but when one key holds a large share of the rows (all NULL routes form a single
key, for instance), its task holds them all. ``hot_keys`` measures which keys do. Their rows are cut
into sub-groups by a *bucket* that never decreases along the order (an hour of the ordering time,
say), while every other key stays whole:

1. a window over (key, bucket) numbers rows and takes the previous value inside the
   bucket;
2. a small table with a row per bucket of a hot key holds the row count and the last value; a
   window over it, by key and bucket order, gives each bucket its starting offset and the last
   value of the preceding non-empty bucket;
3. joining it to the rows fixes the first row of every bucket.

The result equals the single-window answer exactly. The fact rows are shuffled once. Without a hot
key the first step is a plain window, and there are no others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.workspace import checkpointed, stored_side

_B = "_seq_bucket"
_N = "_seq_bucket_rows"
_OFF = "_seq_bucket_offset"
_PREV_LAST = "_seq_prev_last"
_RN = "_seq_rn"
_PREV = "_seq_prev"
_HOT = "_seq_hot"

# A window over so many rows is still a light task.
MOST_ROWS = 1_000_000
# Rows dealt by a key with many values get a task for so many of them.
ROWS_PER_TASK = 250_000
# Up to this number of partitions, Spark writes shuffled rows to files without gathering them first.
MOST_PARTITIONS = 200


def dealt_by(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with all rows of a key in one partition, and partitions that stay small as rows grow.

    Rows of a few numbers compress so well that a partition of the usual shuffled size holds
    millions of them, too many to sort or to group at once.
    """
    return rows.repartition(min(rows.count() // ROWS_PER_TASK + 1, MOST_PARTITIONS), key)


def _non_null(bucket: Column) -> Column:
    """Bucket with NULL mapped below every real bucket, where NULL order values sort."""
    return F.coalesce(bucket.cast("long"), F.lit(-(2**62)).cast("long"))


def _key_columns(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace nullable keys by a non-null pair so that NULL keys still join as one key."""
    cols = []
    for k in keys:
        df = df.withColumn(f"_seq_isnull_{k}", F.col(k).isNull()).withColumn(
            f"_seq_key_{k}", F.coalesce(F.col(k), F.lit(0).cast(df.schema[k].dataType))
        )
        cols += [f"_seq_isnull_{k}", f"_seq_key_{k}"]
    return df, cols


def hot_keys(rows: DataFrame, keys: Sequence[str], most_rows: int = MOST_ROWS) -> DataFrame | None:
    """The keys with more than ``most_rows`` rows, measured now; None if there are none.

    ``rows`` may be any table that holds at least the rows to be ordered later, so a plain scan of
    the key columns will do. Few keys can be hot: at most one for every ``most_rows`` rows.
    """
    counted = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counted.where(F.col("_rows") > most_rows).select(*keys).transform(checkpointed)
    return None if hot.isEmpty() else hot


def ordered_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    prev_name: str,
    index_name: str | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add the previous row's ``value`` and (optionally) the 1-based row index per key.

    ``order`` lists the ordering columns (ascending, NULLs first). ``hot`` holds the keys whose
    rows are split by ``bucket``, a non-decreasing function of that order, e.g. an hour number of
    the first column; see ``hot_keys``.
    """
    by_order = [F.col(c).asc_nulls_first() for c in order]
    if hot is None:
        whole = Window.partitionBy(*keys).orderBy(*by_order)
        out = df.withColumn(prev_name, F.lag(value).over(whole))
        return out.withColumn(index_name, F.row_number().over(whole).cast("long")) if index_name else out

    work, kcols = _key_columns(df, keys)
    marks, _ = _key_columns(hot.select(*keys), keys)
    work = work.join(stored_side(marks.select(*kcols, F.lit(True).alias(_HOT))), kcols, "left")
    work = work.withColumn(_B, F.when(F.col(_HOT), _non_null(bucket)).otherwise(0))
    part = kcols + [_B]
    fine = Window.partitionBy(*part).orderBy(*by_order)
    rows = work.withColumn(_PREV, F.lag(value).over(fine)).withColumn(_RN, F.row_number().over(fine))

    if value == order[0]:
        last = F.max(value)
    else:
        last = F.max_by(F.col(value), F.struct(*[F.col(c) for c in order]))
    buckets = rows.where(_HOT).groupBy(*part).agg(F.count(F.lit(1)).alias(_N), last.alias("_seq_last"))
    coarse = Window.partitionBy(*kcols).orderBy(F.col(_B).asc_nulls_first())
    buckets = buckets.select(
        *part,
        F.sum(_N).over(coarse.rowsBetween(Window.unboundedPreceding, -1)).alias(_OFF),
        F.lag("_seq_last").over(coarse).alias(_PREV_LAST),
    )
    out = rows.join(buckets, on=part, how="left")
    out = out.withColumn(prev_name, F.when(F.col(_RN) == 1, F.col(_PREV_LAST)).otherwise(F.col(_PREV)))
    if index_name:
        out = out.withColumn(index_name, (F.coalesce(F.col(_OFF), F.lit(0)) + F.col(_RN)).cast("long"))
    return out.drop(*part, _HOT, _RN, _PREV, _OFF, _PREV_LAST)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, bucket: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over a key's rows up to and including each row.

    Split by ``bucket`` like ``ordered_neighbours``: sums run inside every bucket, and a small
    table of bucket totals gives what the buckets before it add.
    """
    work, kcols = _key_columns(df.withColumn(_B, _non_null(bucket)), keys)
    part = kcols + [_B]
    fine = Window.partitionBy(*part).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    rows = work.withColumn(name, F.sum(value).over(fine.rowsBetween(Window.unboundedPreceding, 0)))
    coarse = Window.partitionBy(*kcols).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(*part).agg(F.sum(value).alias(_N)).select(*part, F.coalesce(F.sum(_N).over(coarse), F.lit(0)).alias(_OFF))
    return rows.join(buckets, on=part, how="inner").withColumn(name, F.col(name) + F.col(_OFF)).drop(*part, _OFF)


def global_position(df: DataFrame, order: Sequence[str], bucket: Column, name: str = "position") -> DataFrame:
    """Gapless 0-based position of every row in ``order`` over the whole table.

    A plain ``row_number()`` over an unpartitioned window moves every row into one task.
    Here rows are numbered within buckets of the order and offset by the running row
    count of the preceding buckets, which is computed over the small bucket table.
    """
    work = df.withColumn(_B, _non_null(bucket))
    fine = Window.partitionBy(_B).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    rows = work.withColumn(_RN, F.row_number().over(fine))
    buckets = rows.groupBy(_B).agg(F.count(F.lit(1)).alias(_N))
    running = Window.orderBy(F.col(_B).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(_B, F.coalesce(F.sum(_N).over(running), F.lit(0)).alias(_OFF))
    out = rows.join(buckets, on=[_B], how="inner")
    return out.withColumn(name, (F.col(_OFF) + F.col(_RN) - 1).cast("long")).drop(_B, _RN, _OFF)


def dense_rank_global(df: DataFrame, value: str, bucket: Column, name: str = "rank") -> DataFrame:
    """1-based dense rank of ``value`` (ascending) over the whole table.

    The distinct values are positioned with ``global_position`` and joined back, so no
    step holds every row in one task; equal values share a rank.
    """
    distinct = df.select(value).where(F.col(value).isNotNull()).distinct()
    ranked = global_position(distinct, order=[value], bucket=bucket, name="_dr_pos")
    ranked = ranked.select(F.col(value).alias("_dr_value"), (F.col("_dr_pos") + 1).cast("int").alias(name))
    return df.join(ranked, df[value] == ranked["_dr_value"], "left").drop("_dr_value")
