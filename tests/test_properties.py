"""Properties: the split window operators agree with plain windows on any input, and
extraction does not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from conftest import rows_of
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from dwell.functions import epoch_hours, epoch_minutes
from dwell.operators.sequence import global_position, hot_keys, ordered_neighbours
from dwell.plans import extract
from dwell.sources import read_table

BASE = dt.datetime(2024, 1, 1)

row = st.tuples(
    st.one_of(st.none(), st.integers(0, 3)),
    st.one_of(st.none(), st.integers(0, 60 * 72).map(lambda m: BASE + dt.timedelta(minutes=m))),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40), st.integers(1, 5))
def test_neighbours_equal_plain_window(spark, rows, parts):
    df = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(rows)], "id long, k long, t timestamp_ntz").repartition(parts)
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), "id")
    want = df.select("id", F.lag("t").over(w).alias("prev"), F.row_number().over(w).cast("long").alias("idx"))
    for hot in (None, hot_keys(df, ["k"], most_rows=6)):
        got = ordered_neighbours(df, ["k"], ["t", "id"], "t", epoch_hours("t"), "prev", "idx", hot)
        assert rows_of(got.select("id", "prev", "idx")) == rows_of(want)
    pos = global_position(df, ["t", "id"], epoch_minutes("t"))
    want_pos = df.select("id", (F.row_number().over(Window.orderBy(F.col("t").asc_nulls_first(), "id")) - 1).cast("long").alias("position"))
    assert rows_of(pos.select("id", "position")) == rows_of(want_pos)


def test_extract_does_not_depend_on_partitioning(spark, root):
    items = read_table(spark, root, "delivery_items")
    a = rows_of(extract.service_time_extract(items))
    b = rows_of(extract.service_time_extract(items.repartition(13, "sector_code")))
    assert a == b
