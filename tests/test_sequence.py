"""Skew-safe ordered neighbours and global positions equal the plain window answers."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from dwell.functions import epoch_hours, epoch_minutes
from dwell.operators import sequence
from dwell.operators.sequence import dense_rank_global, global_position, hot_keys, ordered_neighbours
from dwell.plans import reports
from dwell.sources.tables import DELIVERY_ITEMS


def _rows(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key (None) holds a third of the rows; times collide on purpose.
        key = None if i % 3 == 0 else rnd.randint(1, 5)
        t = f"2024-01-{rnd.randint(1, 3):02d} {rnd.randint(0, 23):02d}:{rnd.choice([0, 30]):02d}:00"
        rows.append((i, key, t))
    return rows


def test_ordered_neighbours_match_single_window(spark):
    df = spark.createDataFrame(_rows(600, 1), "id long, k long, t string").withColumn("t", F.col("t").cast("timestamp_ntz"))
    hot = hot_keys(df, ["k"], most_rows=150)
    assert [r.k for r in hot.collect()] == [None] and hot_keys(df, ["k"]) is None
    got = ordered_neighbours(df, ["k"], ["t", "id"], "t", epoch_hours("t"), "prev", "idx", hot)
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("id", F.lag("t").over(w).alias("prev"), F.row_number().over(w).cast("long").alias("idx"))
    a = sorted(tuple(r) for r in got.select("id", "prev", "idx").collect())
    b = sorted(tuple(r) for r in want.collect())
    assert a == b


def test_global_position_is_row_number(spark):
    df = spark.createDataFrame(_rows(500, 2), "id long, k long, t string").withColumn("t", F.col("t").cast("timestamp_ntz"))
    got = global_position(df, ["t", "id"], epoch_minutes("t"))
    want = df.select("id", (F.row_number().over(Window.orderBy("t", "id")) - 1).cast("long").alias("position"))
    assert sorted(tuple(r) for r in got.select("id", "position").collect()) == sorted(tuple(r) for r in want.collect())


def test_dense_rank_global(spark):
    df = spark.createDataFrame([(1, 2.5), (2, 1.0), (3, 2.5), (4, 7.25), (5, 1.0)], "id long, v double")
    got = {r.id: r.rank for r in dense_rank_global(df, "v", F.floor("v")).collect()}
    assert got == {1: 2, 2: 1, 3: 2, 4: 3, 5: 1}


def _items(spark, n):
    ids = spark.range(n)
    return ids.select(*[(F.col("id") if f.name == "item_id" else F.lit(None)).cast(f.dataType).alias(f.name) for f in DELIVERY_ITEMS.fields])


def test_repeated_items_are_counted_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(sequence, "ROWS_PER_TASK", 100)
    items = _items(spark, 2000)
    checks = reports.item_quality_checks(items.unionByName(items.where("item_id < 7")))
    assert {r.check: r.rows for r in checks.collect()}["repeated_row"] == 7
    assert "REPARTITION_BY_NUM" in checks._jdf.queryExecution().toString()
