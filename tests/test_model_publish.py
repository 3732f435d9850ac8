"""Training, early stopping, publishing, reloading and scoring."""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import math
import tempfile

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from dwell import jobs
from dwell.learn import boosting
from dwell.learn.boosting import CELL_KEYS, early_stopping
from dwell.plans import publish, train
from dwell.settings import DEFAULT
from dwell.sources import read_table


def test_early_stopping_rule():
    assert early_stopping([5, 4, 4.5, 3.9, 4, 4.1, 4.2, 1], patience=3, max_rounds=3000) == (4, 7)
    assert early_stopping([5, 4, 3], patience=3, max_rounds=3000) == (3, None)
    assert early_stopping([5, 4, 3], patience=3, max_rounds=3) == (3, 3)


@pytest.mark.parametrize("n", [40, 400])
def test_small_train_sets_use_the_same_learner(spark, n):
    # Invented rows: area A takes 4 minutes and area B 8; under 60 train rows no split is allowed.
    rows = [("train" if i < n else "valid", "AB"[i % 2], 1, 17, 4 + 4 * (i % 2), 6.0) for i in range(n + 20)]
    encoded = spark.createDataFrame(rows, "split string, area string, weekday int, hour int, service_minutes long, encoded_mean double")
    fitted = boosting.fit(encoded, dataclasses.replace(DEFAULT, patience=5, max_rounds=30))
    got = {r.area: r.prediction for r in boosting.predict_rows(fitted, encoded).collect()}
    shrunk = 2 * (1 - 0.97**30) if n >= 60 else 0
    assert got == pytest.approx({"A": 6 - shrunk, "B": 6 + shrunk})
    assert (fitted.best_round, fitted.stop_round) == ((30, 30) if n >= 60 else (1, 6))


def test_a_fit_reads_the_encoded_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(area):
        seen.add(1)
        return area

    # Invented rows, as above.
    rows = [("train" if i < 100 else "valid", "AB"[i % 2], 1, 17, 4 + 4 * (i % 2), 6.0) for i in range(120)]
    encoded = spark.createDataFrame(rows, "split string, area string, weekday int, hour int, service_minutes long, encoded_mean double")
    fitted = boosting.fit(encoded.withColumn("area", counted("area")), dataclasses.replace(DEFAULT, patience=1, max_rounds=1))
    assert seen.value == 120
    assert {(r.value, r.train_rows) for r in fitted.vocabulary.where("feature = 'area'").collect()} == {("A", 50), ("B", 50)}


def test_model_is_no_worse_than_the_mean_on_the_smallest_tables(spark):
    scores = jobs.model_vs_baseline(spark, data_dir("sf0.001")).where("split = 'test'").first()
    assert scores.model_rmse <= 1.05 * scores.mean_rmse


def test_model_reports_on_known_predictions(spark):
    # Invented predictions of a made-up fit.
    rows = [(0, "train", "A", 4, 5.0), (1, "test", "A", 4, 3.0), (2, "test", "A", 8, 5.0), (3, "test", "B", 5, 5.0)]
    predictions = spark.createDataFrame(rows, "position long, split string, area string, service_minutes long, prediction double")
    fitted = boosting.FittedModel(None, None, {}, best_round=1, stop_round=2, best_valid_rmse=1.5, curve=[(1, 2.0, 1.5), (2, 1.0, 1.75)])
    run = train.TrainedRun(None, fitted, predictions)
    assert sorted(map(tuple, train.residuals_by_area(run).collect())) == [("A", 2, 2.0, 2.0, math.sqrt(5)), ("B", 1, 0.0, 0.0, 0.0)]
    assert sorted(map(tuple, train.learning_curve(spark, run).collect())) == [(1, "train", 2.0), (1, "valid", 1.5), (2, "train", 1.0), (2, "valid", 1.75)]
    assert tuple(train.early_stopping_round(spark, run).first()) == (1, 2, 1.5, 2)


@pytest.fixture(scope="module")
def published(spark, root):
    storage = tempfile.mkdtemp(prefix="dwell-models-")
    history = publish.history_path(storage)
    run = publish.daily_train_and_publish(
        spark, read_table(spark, root, "delivery_items"), read_table(spark, root, "time_blocks"), storage, history
    )
    return storage, history, run


def test_training_laws(published):
    _, _, p = published
    f = p.run.fitted
    valid = [v for _, _, v in f.curve]
    assert f.best_round == valid.index(min(valid)) + 1
    assert f.stop_round == len(f.curve) == min(f.best_round + 100, 3000)
    vs = train.model_vs_baseline(p.run).where("split = 'test'").first()
    assert vs.model_rmse <= 1.05 * vs.mean_rmse


def test_metrics_follow_from_predictions(published):
    _, _, p = published
    ev = {r.split: r for r in train.evaluation(p.run).collect()}
    preds = p.run.predictions.select("split", "service_minutes", "prediction").collect()
    for split in ("train", "valid", "test"):
        rows = [(r.service_minutes, r.prediction) for r in preds if r.split == split]
        mse = sum((y - q) ** 2 for y, q in rows) / len(rows)
        assert math.isclose(ev[split].rmse, math.sqrt(mse), rel_tol=1e-9)
        assert all(math.isfinite(q) for _, q in rows)
    assert ev["train"].under_10 is None and ev["test"].under_10 is not None


def test_cells_share_predictions(published):
    _, _, p = published
    per_cell = p.run.predictions.groupBy(*CELL_KEYS).agg(F.count_distinct("prediction").alias("n"))
    assert per_cell.where("n > 1").count() == 0


def test_bundle_reloads_and_reproduces(spark, published):
    _, _, p = published
    bundle = publish.load_bundle(spark, p.paths.model_path)
    publish.verify_bundle(bundle, p.run)
    entries = {r.entry: r.entries for r in publish.bundle_entries(bundle).collect()}
    assert entries["feature_columns"] == 4 and entries["categorical_features"] == 3
    assert entries["hour_labels"] == 12 and entries["lookup_global"] == 1 and entries["model"] == 1


def test_metadata_is_one_json_file(published):
    _, _, p = published
    with open(p.paths.metadata_path, encoding="utf-8") as f:
        metadata = json.load(f)
    assert metadata["model_version"] == p.paths.version
    assert metadata["dataset"]["processed_rows"] == sum(metadata["split_summary"][f"{s}_rows"] for s in ("train", "valid", "test"))


def test_unseen_categories_score(spark, published):
    _, _, p = published
    bundle = publish.load_bundle(spark, p.paths.model_path)
    cells = spark.createDataFrame(
        [("no-such-area", 2, 17, 5.0), (None, None, None, 5.0), ("GW", 9, 30, 5.0)],
        "area string, weekday int, hour int, encoded_mean double",
    )
    got = bundle.predict_cells(cells).collect()
    assert len(got) == 3 and all(math.isfinite(r.prediction) for r in got)


def test_score_requests_with_latest(spark, root, published):
    storage, history, p = published
    requests = read_table(spark, root, "score_requests")
    scored = publish.score_requests_with_latest(spark, requests, history, "svc-time")
    assert scored.count() == requests.count()
    assert scored.where("encoded_mean IS NULL OR predicted_minutes IS NULL").count() == 0
    grid = publish.service_time_grid(spark, publish.load_bundle(spark, p.paths.model_path))
    n_areas = publish.load_bundle(spark, p.paths.model_path).vocabulary.where("feature = 'area'").count()
    assert grid.count() == 84 * n_areas
    joined = scored.join(
        grid.select("area", "weekday", "hour", F.col("predicted_minutes").alias("g")), ["area", "weekday", "hour"]
    )
    assert joined.where("abs(predicted_minutes - g) > 1e-12").count() == 0


def test_category_vocabulary_codes(spark, root):
    rows = jobs.category_vocabulary(spark, root).collect()
    for feature in ("area", "weekday", "hour"):
        vals = [r for r in rows if r.feature == feature]
        ordered = sorted(vals, key=lambda r: r.value if feature == "area" else int(r.value))
        assert [r.code for r in ordered] == list(range(len(vals)))
