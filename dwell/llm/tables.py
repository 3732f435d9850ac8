"""Stored intermediate tables and joins that stay even when one key holds many rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwell.workspace import new_folder

BROADCAST_BYTES = 64 * 1024 * 1024


def stored(df: DataFrame, purpose: str, group_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """The rows of ``df`` written once to the shared work folder and read back.

    Later stages then re-read files instead of recomputing, also after an executor is lost.
    ``group_bytes`` bounds what a writer or reader holds at once; lower it for wide rows.
    """
    return stored_for_now(df, purpose, group_bytes)[0]


def stored_for_now(df: DataFrame, purpose: str, group_bytes: int = 128 * 1024 * 1024) -> tuple[DataFrame, Callable[[], None]]:
    """Like ``stored``, with a function that removes the files written here.

    Call it when everything that reads them is itself stored.
    """
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    df.write.option("parquet.block.size", group_bytes).parquet(path)

    def remove() -> None:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), remove


def text_bytes(name: str = "text") -> Column:
    """The text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def chunk_number() -> Column:
    """A number for every row of a table of chunks, small enough to multiply by a chunk's rows.

    Spark's own row numbers keep 33 bits for the rows of a partition. Chunks hold half a megabyte
    or more, so 20 bits do for partitions of up to 512 GB, and leave room for eight million of them.
    """
    number = F.monotonically_increasing_id()
    return F.shiftleft(F.shiftright(number, 33), 20) + F.pmod(number, F.lit(1 << 33))


def small_or_shuffled(side: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast for a side of known size if it is small; else leave a shuffled join."""
    return F.broadcast(side) if size <= BROADCAST_BYTES else side


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Left-join one group row per key to many rows, without gathering a large group in a task.

    ``groups[size]`` is the number of rows of each key. At most a thousand keys can hold a
    thousandth of all rows, so those are broadcast; every other key is shuffled.
    """
    large = F.col(size) >= F.lit(max(1000, total // 1000))
    hot, cold = groups.where(large), groups.where(~large)
    names = [c for c in groups.columns if c != key]
    hot = hot.select(key, F.struct(*names).alias("_hot"))
    cold = cold.select(key, F.struct(*names).alias("_cold"))
    marked = rows.join(F.broadcast(hot), key, "left")
    found = marked.where(F.col("_hot").isNotNull()).withColumn("_group", F.col("_hot")).drop("_hot")
    rest = marked.where(F.col("_hot").isNull()).drop("_hot").join(cold, key, "left").withColumnRenamed("_cold", "_group")
    return found.unionByName(rest).select(*rows.columns, *[F.col(f"_group.{c}").alias(c) for c in names])
