"""Running a stream into the exactly-once file sink and reading back what it committed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_to_sink(df: DataFrame, path: str, checkpoint: str, until_caught_up: bool = True):
    """Start ``df`` into a Parquet file sink at ``path``.

    With ``until_caught_up`` the query processes everything available now (in as many
    micro-batches as the source's rate limit gives) and stops; otherwise it keeps
    running and the caller owns the returned query.
    """
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if until_caught_up:
        query = writer.trigger(availableNow=True).start(path)
        query.awaitTermination()
        return query
    return writer.start(path)


def committed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows the sink committed (Spark reads the sink's log and skips uncommitted files)."""
    return spark.read.schema(schema).parquet(path)
