"""Connected components of links between documents, found by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwell.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with over any number of steps.

    ``links`` has columns ``a`` and ``b``. Each round hangs every node's neighbours below the
    smallest of them, first among larger and then among smaller neighbours, until only stars
    are left; rounds grow with the logarithm of the longest path. Nodes without links are absent.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.unionByName(least.where("least < node").select("node", F.col("least").alias("root"))).distinct()
        small = large.groupBy("node").agg(F.min("root").alias("least"))
        linked = large.join(small, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = stored(linked.unionByName(small.select("node", F.col("least").alias("root"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
