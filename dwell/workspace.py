"""Where jobs write: folders under the cluster's shared checkpoint directory.

Jobs that write tables (merged item state, published bundles, stream checkpoints) put
them under ``spark.checkpoint.dir``, the shared folder a cluster names for reliable
checkpoints. A local session without that setting gets a fresh temporary folder, which
is only acceptable because a local session is a single machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A join side up to this size is sent whole to every executor.
BROADCAST_BYTES = 64 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up when needed."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="dwell-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    path = os.path.join(checkpoint_root(spark), "dwell", f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of ``df`` in the shared checkpoint folder, with their lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_rows(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of ``df`` written once as columns to the shared work folder and read back.

    For tables that grow with the deliveries: later steps read only the columns they use, which a
    checkpoint, made of whole rows, does not allow.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_side(df: DataFrame) -> DataFrame:
    """The checkpointed rows of one side of a join, hinted for broadcast if they are few.

    Their size is measured on the stored rows: text lengths plus sixteen bytes a column. A
    larger side gets no hint, and Spark then shuffles both.
    """
    side = checkpointed(df)
    width = F.lit(16 * len(side.columns))
    for name, kind in side.dtypes:
        if kind == "string":
            width = width + F.coalesce(F.octet_length(name), F.lit(0))
    size = side.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(side) if size <= BROADCAST_BYTES else side


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """One object at ``path`` holding ``text``, in any storage Spark can write to."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, True)
    try:
        out.write(text.encode("utf-8"))
    finally:
        out.close()
