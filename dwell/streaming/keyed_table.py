"""Tables kept current by streams: rows in buckets of a key, replaced bucket by bucket.

A stored table is a set of buckets, each a folder of Parquet files. A batch writes new versions of
only the buckets it touches, under a name of their own, and then one small file that lists every
current bucket. That file is the commit: a batch that stopped before it is invisible, and when it
runs again it starts from the tables before it. Files are never changed or removed, so readers of
an older version keep it. Tables that follow this one find there which keys each batch changed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwell.operators.sequence import MOST_PARTITIONS, ROWS_PER_TASK
from dwell.workspace import write_text

BUCKETS = 16  # of a new table; name more for a large one, so that a batch rewrites less of it
PART = "_part"
_COMMIT = "version long, changes long, changed string, buckets int, folders map<string,string>"


class KeyedTable:
    """The table under ``root``, bucketed by a hash of ``key`` (NULL is a key too), for one writer.

    ``read`` can go back to any version.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: T.StructType, buckets: int = BUCKETS) -> None:
        self.spark, self.root, self.key, self.schema = spark, root, key, schema
        # The last two lists of buckets are at hand: only the last batch can be done again.
        last = self.commits().orderBy(F.desc("version")).limit(2).collect()
        self._listed = {r["version"]: {int(b): f for b, f in r["folders"].items()} for r in last}
        self.buckets = last[0]["buckets"] if last else buckets

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def in_parts(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their part of a bucket, and all rows of a part in one task.

        Grouped by part and key, they can be merged and then written without moving again.
        """
        wanted = -(-(rows.count() // ROWS_PER_TASK + 1) // self.buckets)
        parts = self.buckets * max(1, min(wanted, MOST_PARTITIONS // self.buckets))
        return rows.withColumn(PART, F.pmod(F.xxhash64(self.key), F.lit(parts)).cast("int")).repartitionById(parts, PART)

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """Which buckets hold the given keys; at most ``buckets`` numbers."""
        return [r[0] for r in keys.select(self.bucket()).distinct().collect()]

    def commits(self) -> DataFrame:
        """version, changes, changed keys' folder and buckets of every finished batch."""
        try:
            found = self.spark.read.schema(_COMMIT).json(f"{self.root}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _COMMIT)
        return found.where(F.col("version").isNotNull())  # not a file that was cut short

    def _folders(self, before: int | None = None) -> dict[int, str]:
        known = [version for version in self._listed if before is None or version < before]
        if known or not self._listed:
            return self._listed[max(known)] if known else {}
        older = self.commits().where(F.col("version") < before).orderBy(F.desc("version")).limit(1).collect()
        return {int(b): f for b, f in older[0]["folders"].items()} if older else {}

    def last_version(self) -> int | None:
        return max(self._listed, default=None)

    def exists(self, before: int | None = None) -> bool:
        if before is None or not self._listed or min(self._listed) < before:
            return bool(self._listed)
        return self.commits().where(F.col("version") < before).limit(1).count() > 0

    def changed_keys(self, version: int) -> DataFrame | None:
        """Keys of the changes that led to a version; None if they were not kept."""
        folder = self.commits().where(F.col("version") == version).first()["changed"]
        return self._keys(folder) if folder else None

    def _keys(self, folder: str) -> DataFrame:
        return self.spark.read.schema(T.StructType([self.schema[self.key]])).parquet(f"{self.root}/{folder}")

    def read(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The table now, or as it was before a version; all of it or only some buckets."""
        folders = self._folders(before)
        paths = [f"{self.root}/{f}/bucket={b}" for b, f in sorted(folders.items()) if buckets is None or b in buckets]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, version: int, buckets: list[int] | None = None, changes: DataFrame | None = None) -> None:
        """Make ``rows`` the whole content of ``buckets`` (of the table, if None) from ``version`` on.

        ``changes`` are the rows of the feed that led to it: their number and keys are kept with the
        version. Rows that come from ``in_parts`` are written where they are.
        """
        name = uuid.uuid4().hex
        folder, changed = f"data/{name}", f"changed/{name}" if changes is not None else None
        if changed:
            changes.select(self.key).write.parquet(f"{self.root}/{changed}")
        spread = rows.select(*self.schema.names).withColumn("bucket", self.bucket())
        if PART not in rows.columns:
            spread = spread.hint("rebalance", "bucket")
        spread.write.partitionBy("bucket").parquet(f"{self.root}/{folder}")
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}/bucket=*")
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        filled = {int(status.getPath().getName().split("=")[1]): folder for status in found}
        kept = {} if buckets is None else {b: f for b, f in self._folders(version).items() if b not in buckets}
        count = self._keys(changed).count() if changed else 0
        commit = {"version": version, "changes": count, "changed": changed, "buckets": self.buckets, "folders": {str(b): f for b, f in (kept | filled).items()}}
        write_text(self.spark, f"{self.root}/commits/{version + 1:012d}.json", json.dumps(commit))
        before = [v for v in self._listed if v < version]
        self._listed = {v: self._listed[v] for v in before if v == max(before)} | {version: kept | filled}
