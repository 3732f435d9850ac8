"""Training and evaluation of the daily service-time model.

``train_model`` fits the boosted-tree ensemble on the split-and-encoded rows; the
reports below read its curve, its predictions and its errors. Predictions are made per
(area, weekday, hour) cell and joined back to rows, and every metric is computed on
the original rows.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.learn import boosting
from dwell.learn.vocabulary import category_vocabulary
from dwell.operators.metrics import regression_metrics
from dwell.settings import DEFAULT, Settings


@dataclasses.dataclass
class TrainedRun:
    """The encoded rows, the fitted model and the per-row predictions of one run."""

    encoded: DataFrame
    fitted: boosting.FittedModel
    predictions: DataFrame


def train_model(encoded: DataFrame, s: Settings = DEFAULT) -> TrainedRun:
    fitted = boosting.fit(encoded, s)
    predictions = boosting.predict_rows(fitted, encoded).withColumn(
        "ape", F.try_divide(F.abs(F.col("service_minutes") - F.col("prediction")) * 100.0, F.col("service_minutes"))
    )
    return TrainedRun(encoded=encoded, fitted=fitted, predictions=predictions)


def evaluation(run: TrainedRun) -> DataFrame:
    """Per split: rows, rmse, mae, mape, r2; under_10/under_30 on test only; best_round."""
    m = regression_metrics(run.predictions, "service_minutes", "prediction")
    test_only = F.col("split") == "test"
    return m.select(
        "split", "rows", "rmse", "mae", "mape", "r2",
        F.when(test_only, F.col("under_10")).alias("under_10"),
        F.when(test_only, F.col("under_30")).alias("under_30"),
        F.lit(run.fitted.best_round).cast("int").alias("best_round"),
    )


def learning_curve(spark: SparkSession, run: TrainedRun) -> DataFrame:
    """Train and valid RMSE after every fitted round."""
    rows = [(r, "train", t) for r, t, _ in run.fitted.curve] + [(r, "valid", v) for r, _, v in run.fitted.curve]
    return spark.createDataFrame(rows, "round int, split string, rmse double")


def early_stopping_round(spark: SparkSession, run: TrainedRun) -> DataFrame:
    f = run.fitted
    return spark.createDataFrame(
        [(f.best_round, f.stop_round, float(f.best_valid_rmse), f.stop_round)],
        "best_round int, stop_round int, best_valid_rmse double, rounds_fitted int",
    )


def predict_all_splits(run: TrainedRun) -> DataFrame:
    """Per cleaned row: position, split, target, prediction and percentage error."""
    return run.predictions.select("position", "split", "service_minutes", "prediction", "ape")


def model_vs_baseline(run: TrainedRun) -> DataFrame:
    """Model RMSE against the encoded-mean baseline and the plain train mean, per split."""
    p = run.predictions
    train_mean = p.where(F.col("split") == "train").agg(F.avg(F.col("service_minutes").cast("double")).alias("_tm"))
    y = F.col("service_minutes").cast("double")

    def rmse(pred):
        return F.sqrt(F.avg((y - pred) * (y - pred)))

    out = p.crossJoin(F.broadcast(train_mean)).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        rmse(F.col("prediction")).alias("model_rmse"),
        rmse(F.col("encoded_mean")).alias("baseline_rmse"),
        rmse(F.col("_tm")).alias("mean_rmse"),
    )
    return out.withColumn(
        "gain_pct", F.try_divide(100.0 * (F.col("baseline_rmse") - F.col("model_rmse")), F.col("baseline_rmse"))
    )


def residuals_by_area(run: TrainedRun) -> DataFrame:
    """Test error per area: bias (mean residual), mae and rmse."""
    t = run.predictions.where(F.col("split") == "test")
    r = F.col("service_minutes").cast("double") - F.col("prediction")
    return t.groupBy("area").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(r).alias("mean_residual"),
        F.avg(F.abs(r)).alias("mae"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
    )


def vocabulary_of(encoded: DataFrame) -> DataFrame:
    """Category values the model learns from train rows, with counts and codes."""
    return category_vocabulary(encoded.where(F.col("split") == "train"))
