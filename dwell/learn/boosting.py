"""Boosted regression trees for service minutes, with validation early stopping.

Every model input -- area, weekday, hour and the encoded mean -- is a function of the
(area, weekday, hour) cell, so all rows of a cell share one prediction. Training
therefore runs on one row per cell: the label is the cell's mean target and the weight
its row count. For squared loss this is exact: the split gain of a weighted cell table
equals that of its rows (the within-cell sum of squares is a constant that cancels), a
leaf's value is the same weighted mean, and a leaf's weight is its row count, so "at
least 30 rows per leaf" becomes a minimum weight fraction. The row-level RMSE of any
round is recovered exactly by adding the within-cell sum of squares back. The cell
table has at most areas x 7 x 12 rows however many stops there are, so the tree
learner's cost stays flat as the data grows.

The ensemble starts from the train mean, a tree of one leaf, and every round adds a tree
fitted to the remaining residuals, shrunken by the learning rate. ``GBTRegressor`` gives its
first tree full weight, which follows small train sets too closely, and has no early stopping
with patience. Here rounds are added until validation RMSE has not improved for ``patience``
of them or the ceiling is reached; the model is the trees up to the best round.
"""

from __future__ import annotations

import dataclasses
import math
import uuid

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor, GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.learn.vocabulary import category_vocabulary, encode_categories
from dwell.settings import CATEGORICAL_FEATURES, DEFAULT, Settings
from dwell.workspace import checkpointed, stored_side

CELL_KEYS = ("area", "weekday", "hour")
# Residuals are stored after so many rounds: the next trees need not apply all earlier ones again.
ROUNDS_PER_TABLE = 4


@dataclasses.dataclass
class FittedModel:
    """A trained ensemble with everything needed to score new cells."""

    model: GBTRegressionModel
    vocabulary: DataFrame
    sizes: dict[str, int]
    best_round: int
    stop_round: int
    best_valid_rmse: float
    curve: list[tuple[int, float, float]]  # (round, train rmse, valid rmse)

    def predict_cells(self, cells: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with area, weekday, hour and encoded_mean."""
        return predict(self.model, cells, self.vocabulary, self.sizes)


def feature_column(sizes: dict[str, int]):
    """Feature vector with nominal metadata: each category feature has its known values
    plus one code for unknown ones."""
    nominal = [
        {"idx": i, "name": f, "num_vals": sizes[f] + 1} for i, f in enumerate(CATEGORICAL_FEATURES)
    ]
    meta = {
        "ml_attr": {
            "attrs": {"nominal": nominal, "numeric": [{"idx": 3, "name": "encoded_mean"}]},
            "num_attrs": 4,
        }
    }
    vec = array_to_vector(
        F.array(
            *[F.col(f"{f}_code").cast("double") for f in CATEGORICAL_FEATURES],
            F.col("encoded_mean").cast("double"),
        )
    )
    return vec.alias("features", metadata=meta)


def cell_table(encoded: DataFrame) -> DataFrame:
    """One row per (split, area, weekday, hour): rows, mean target and within-cell SS."""
    y = F.col("service_minutes").cast("double")
    return (
        encoded.groupBy("split", *CELL_KEYS)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(y).alias("_sum"),
            F.sum(y * y).alias("_sumsq"),
            F.max("encoded_mean").alias("encoded_mean"),
        )
        .select(
            "split",
            *CELL_KEYS,
            "encoded_mean",
            F.col("rows").cast("double").alias("weight"),
            (F.col("_sum") / F.col("rows")).alias("label"),
            F.greatest(F.col("_sumsq") - F.col("_sum") * F.col("_sum") / F.col("rows"), F.lit(0.0)).alias("within_ss"),
        )
    )


def predict(model: GBTRegressionModel, cells: DataFrame, vocabulary: DataFrame, sizes: dict[str, int]) -> DataFrame:
    coded = encode_categories(cells, vocabulary, sizes)
    scored = model.transform(coded.withColumn("features", feature_column(sizes)))
    return scored.drop("features", *[f"{f}_code" for f in CATEGORICAL_FEATURES])


def _learner(s: Settings, n_train: float, max_bins: int) -> DecisionTreeRegressor:
    """One round's tree; with too few rows for two leaves it is a single leaf."""
    can_split = n_train >= 2 * s.min_rows_per_leaf
    return DecisionTreeRegressor(
        labelCol="residual",
        weightCol="weight",
        maxDepth=s.max_depth if can_split else 0,
        minWeightFractionPerNode=(s.min_rows_per_leaf - 0.5) / n_train if can_split else 0.0,
        maxBins=max_bins,
        seed=s.seed,
    )


def _less(rows: DataFrame, tree: DecisionTreeRegressionModel, weight: float) -> DataFrame:
    """``rows`` with the tree's weighted prediction taken off their residuals."""
    left = F.col("residual") - F.lit(weight) * F.col("prediction")
    return tree.transform(rows).withColumn("residual", left).drop("prediction")


def ensemble(spark: SparkSession, trees: list[DecisionTreeRegressionModel], learning_rate: float) -> GBTRegressionModel:
    """The first tree in full plus every later one times the learning rate."""
    gateway, regression = spark.sparkContext._gateway, spark.sparkContext._jvm.org.apache.spark.ml.regression
    parts = gateway.new_array(regression.DecisionTreeRegressionModel, len(trees))
    weights = gateway.new_array(spark.sparkContext._jvm.double, len(trees))
    for i, tree in enumerate(trees):
        parts[i], weights[i] = tree._java_obj, learning_rate if i else 1.0
    return GBTRegressionModel(regression.GBTRegressionModel(f"service-time-{uuid.uuid4().hex[:12]}", parts, weights))


def early_stopping(valid_rmse: list[float], patience: int, max_rounds: int) -> tuple[int, int | None]:
    """(best_round, stop_round) over a curve of valid RMSE for rounds 1, 2, ...

    best_round is the smallest round with the least RMSE so far; fitting stops at the
    first round r with r - best_round == patience. stop_round is None while the curve
    is too short to decide, unless it already reaches ``max_rounds``.
    """
    best, best_val = 0, math.inf
    for r, v in enumerate(valid_rmse, start=1):
        if v < best_val:
            best, best_val = r, v
        if r - best == patience:
            return best, r
        if r == max_rounds:
            return best, r
    return best, None


def _row_rmse(loss: list[float], weight: float, within: float) -> list[float]:
    return [math.sqrt(max((within + x * weight) / weight, 0.0)) for x in loss]


def fit(encoded: DataFrame, s: Settings = DEFAULT) -> FittedModel:
    """Fit on train rows with validation early stopping; returns the best-round model."""
    cells = cell_table(encoded.where(F.col("split").isin("train", "valid"))).transform(checkpointed)
    vocabulary = category_vocabulary(cells.where(F.col("split") == "train"), count="weight").transform(checkpointed)
    sizes = {r["feature"]: r["n"] for r in vocabulary.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = {f: sizes.get(f, 0) for f in CATEGORICAL_FEATURES}

    # MLlib wants as many rows as a feature has codes; a cell without weight stands for unknown values.
    unknown = {"split": F.lit("train"), **{c: F.lit(0.0) for c in ("encoded_mean", "weight", "label", "within_ss")}}
    cells = cells.unionByName(encoded.sparkSession.range(1).select(*[c.alias(n) for n, c in unknown.items()]), allowMissingColumns=True)
    coded = encode_categories(cells, vocabulary, sizes).withColumn("features", feature_column(sizes))
    # Dealt by value, the rows get as many partitions as their size asks for, usually one.
    coded = coded.select("split", "features", "label", "weight", "within_ss").repartition("split", "label").transform(checkpointed)
    stats = {
        r["split"]: (r["w"], r["within"])
        for r in coded.groupBy("split").agg(F.sum("weight").alias("w"), F.sum("within_ss").alias("within")).collect()
    }
    train_in, valid_in = coded.where(F.col("split") == "train"), coded.where(F.col("split") == "valid")
    learner = _learner(s, stats["train"][0], max(32, max(sizes.values()) + 1))

    left = train_in.select("features", "weight", F.col("label").alias("residual"))
    trees = [learner.copy({learner.maxDepth: 0}).fit(left)]
    left = _less(left, trees[0], 1.0)
    stop = None
    while stop is None:
        for _ in range(min(s.rounds_per_check, s.max_rounds + 1 - len(trees))):
            # A tree without a split leaves the residuals as they are, and so would the next.
            settled = len(trees) > 1 and trees[-1].depth == 0
            if not settled and len(trees) % ROUNDS_PER_TABLE == 1:
                left = left.transform(checkpointed)
            trees.append(trees[-1] if settled else learner.fit(left))
            left = left if settled else _less(left, trees[-1], s.learning_rate)
        model = ensemble(encoded.sparkSession, trees, s.learning_rate)
        valid_curve = _row_rmse(model.evaluateEachIteration(valid_in, "squared")[1:], *stats["valid"])
        best, stop = early_stopping(valid_curve, s.patience, s.max_rounds)
    train_curve = _row_rmse(model.evaluateEachIteration(train_in, "squared")[1:], *stats["train"])
    curve = [(r, train_curve[r - 1], valid_curve[r - 1]) for r in range(1, stop + 1)]
    return FittedModel(
        model=ensemble(encoded.sparkSession, trees[: best + 1], s.learning_rate),
        vocabulary=vocabulary,
        sizes=sizes,
        best_round=best,
        stop_round=stop,
        best_valid_rmse=valid_curve[best - 1],
        curve=curve,
    )


def predict_rows(fitted, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` to every row by scoring each (area, weekday, hour) cell once.

    ``fitted`` is anything with ``predict_cells``: a fresh fit or a published bundle. The
    encoded mean is a function of the cell, so the three keys are enough to join on.
    """
    cells = rows.groupBy(*CELL_KEYS).agg(F.max("encoded_mean").alias("encoded_mean"))
    scored = fitted.predict_cells(cells).select(*[F.col(k).alias(f"_c_{k}") for k in CELL_KEYS], "prediction")
    scored = stored_side(scored)
    cond = [rows[k].eqNullSafe(scored[f"_c_{k}"]) for k in CELL_KEYS]
    return rows.join(scored, cond, "left").drop(*[f"_c_{k}" for k in CELL_KEYS])
