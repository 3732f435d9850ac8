"""Category codes of the model's categorical features, learned from train rows.

Areas are ordered by Unicode code points (Spark compares strings as UTF-8 bytes, which
orders them the same way); weekday and hour by number. A value absent from train, or
NULL, scores under one extra code per feature, so scoring never fails on new data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwell.operators.sequence import global_position

from dwell.settings import CATEGORICAL_FEATURES


def category_vocabulary(train: DataFrame, features=CATEGORICAL_FEATURES, count: str | None = None) -> DataFrame:
    """feature, value (text), train_rows, code (0-based rank within the feature).

    ``count`` names a column saying how many rows each row stands for.
    """
    rows = F.sum(count).cast("long") if count else F.count(F.lit(1))
    parts = []
    for f in features:
        counts = train.where(F.col(f).isNotNull()).groupBy(F.col(f).alias("_v")).agg(rows.alias("train_rows"))
        # Codes are positions in value order; the bucket (first code point of text, the
        # number itself otherwise) keeps a large vocabulary from meeting in one task.
        if isinstance(train.schema[f].dataType, T.StringType):
            bucket = F.ascii(F.col("_v"))
        else:
            bucket = F.col("_v").cast("long")
        ranked = global_position(counts, order=["_v"], bucket=bucket, name="_code")
        parts.append(
            ranked.select(
                F.lit(f).alias("feature"),
                F.col("_v").cast("string").alias("value"),
                "train_rows",
                F.col("_code").cast("int").alias("code"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encode_categories(df: DataFrame, vocabulary: DataFrame, sizes: dict[str, int], features=CATEGORICAL_FEATURES) -> DataFrame:
    """Add ``<feature>_code`` per categorical feature; unseen or NULL values get ``sizes[f]``.

    Each join is against one feature's vocabulary, whose size is the number of distinct
    train values of that feature.
    """
    out = df
    for f in features:
        voc = vocabulary.where(F.col("feature") == f).select(
            F.col("value").alias(f"_voc_{f}"), F.col("code").alias(f"_code_{f}")
        )
        out = out.join(voc, F.col(f).cast("string") == F.col(f"_voc_{f}"), "left")
        out = out.withColumn(f"{f}_code", F.coalesce(F.col(f"_code_{f}"), F.lit(sizes[f]))).drop(
            f"_voc_{f}", f"_code_{f}"
        )
    return out
