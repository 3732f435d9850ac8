"""Publishing a trained run and scoring with the latest published model.

A run's files live under ``{root}/{model}/artifacts/{version}/``:

* ``model_bundle/`` -- the MLlib model (``model/``), the category vocabulary, the four
  mean lookups, the hour-block labels, and a ``manifest/`` written last, which names
  the attempt that wrote the bundle, its best round and its feature lists;
* ``metadata.json`` -- settings, dataset counts, split summary and metrics.

The run becomes visible only when its row is appended to the run-history table, after
the bundle and metadata are complete. A version already in the history is never
written again. A bundle left by an attempt that stopped before recording its row is
not visible to anyone, and the next attempt of that version overwrites it component by
component, manifest last.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.functions import area_from_sector, local_hour, local_weekday, ntz_literal
from dwell.learn import boosting
from dwell.operators.encoding import attach_means, mean_lookups
from dwell.plans import clean, extract, split, train
from dwell.settings import CATEGORICAL_FEATURES, DEFAULT, FEATURE_COLUMNS, TARGET_COLUMN, Settings
from dwell.sources.history import commit_run, latest_run_per_model, read_history
from dwell.sources.tables import METRIC_NAMES, RUN_HISTORY
from dwell.workspace import checkpointed, write_text


class VersionExistsError(RuntimeError):
    """The model version is already recorded in the run history."""


@dataclasses.dataclass(frozen=True)
class RunPaths:
    root: str
    model: str
    version: str

    @property
    def artifacts(self) -> str:
        return f"{self.root}/{self.model}/artifacts/{self.version}"

    @property
    def model_path(self) -> str:
        return f"{self.artifacts}/model_bundle"

    @property
    def metadata_path(self) -> str:
        return f"{self.artifacts}/metadata.json"


def history_path(root: str) -> str:
    return f"{root}/run_history"


def version_of(as_of: dt.datetime, offset_hours: int = 9) -> tuple[str, str]:
    """(model_version, trained_at) of a run at ``as_of`` UTC: wall time at the fixed offset."""
    local = as_of + dt.timedelta(hours=offset_hours)
    sign = "+" if offset_hours >= 0 else "-"
    suffix = f"{sign}{abs(offset_hours):02d}:00"
    return local.strftime("%Y%m%dT%H%M%S"), local.strftime("%Y-%m-%dT%H:%M:%S") + suffix


@dataclasses.dataclass
class Bundle:
    """A published bundle, loaded back from storage."""

    model: GBTRegressionModel
    vocabulary: DataFrame
    lookups: DataFrame
    hour_labels: DataFrame
    manifest: dict

    @property
    def sizes(self) -> dict[str, int]:
        return dict(self.manifest["category_sizes"])

    def predict_cells(self, cells: DataFrame) -> DataFrame:
        return boosting.predict(self.model, cells, self.vocabulary, self.sizes)


def write_bundle(
    spark: SparkSession, run: train.TrainedRun, lookups: DataFrame, hour_labels: DataFrame, paths: RunPaths, s: Settings
) -> str:
    """Write every bundle component, then the manifest; returns the attempt id."""
    attempt = uuid.uuid4().hex
    b = paths.model_path
    run.fitted.model.write().overwrite().save(f"{b}/model")
    run.fitted.vocabulary.write.mode("overwrite").parquet(f"{b}/vocabulary")
    lookups.write.mode("overwrite").parquet(f"{b}/lookups")
    hour_labels.select("hour", "block_label").write.mode("overwrite").parquet(f"{b}/hour_labels")
    manifest = spark.createDataFrame(
        [
            (
                attempt,
                s.model_name,
                paths.version,
                run.fitted.best_round,
                list(FEATURE_COLUMNS),
                list(CATEGORICAL_FEATURES),
                {k: int(v) for k, v in run.fitted.sizes.items()},
            )
        ],
        "attempt_id string, model_name string, model_version string, best_round int, "
        "feature_columns array<string>, categorical_features array<string>, category_sizes map<string,int>",
    )
    manifest.coalesce(1).write.mode("overwrite").json(f"{b}/manifest")
    return attempt


def load_bundle(spark: SparkSession, model_path: str) -> Bundle:
    """Load a complete bundle; fails when the manifest (written last) is absent."""
    manifest = spark.read.schema(
        "attempt_id string, model_name string, model_version string, best_round int, "
        "feature_columns array<string>, categorical_features array<string>, category_sizes map<string,int>"
    ).json(f"{model_path}/manifest").collect()
    if len(manifest) != 1:
        raise RuntimeError(f"Incomplete model bundle at {model_path}")
    return Bundle(
        model=GBTRegressionModel.load(f"{model_path}/model"),
        vocabulary=spark.read.parquet(f"{model_path}/vocabulary"),
        lookups=spark.read.parquet(f"{model_path}/lookups"),
        hour_labels=spark.read.parquet(f"{model_path}/hour_labels"),
        manifest=manifest[0].asDict(recursive=True),
    )


def bundle_entries(bundle: Bundle) -> DataFrame:
    """One row per bundle entry with its number of entries, as read back from storage."""
    m = bundle.manifest
    spark = bundle.lookups.sparkSession
    fixed = spark.createDataFrame(
        [
            ("model", 1 if bundle.model.getNumTrees > 0 else 0),
            ("best_round", 1 if m["best_round"] else 0),
            ("feature_columns", len(m["feature_columns"])),
            ("categorical_features", len(m["categorical_features"])),
        ],
        "entry string, entries bigint",
    )
    labels = bundle.hour_labels.agg(F.lit("hour_labels").alias("entry"), F.count(F.lit(1)).alias("entries"))
    lookups = bundle.lookups.groupBy(F.concat(F.lit("lookup_"), F.col("level")).alias("entry")).agg(
        F.count(F.lit(1)).alias("entries")
    )
    return fixed.unionByName(labels).unionByName(lookups)


def verify_bundle(bundle: Bundle, run: train.TrainedRun) -> None:
    """Reloaded model must reproduce the run's predictions on every cell exactly."""
    cells = run.predictions.select(*boosting.CELL_KEYS, "encoded_mean", F.col("prediction").alias("_expected")).distinct()
    again = bundle.predict_cells(cells)
    bad = again.where(~F.col("prediction").eqNullSafe(F.col("_expected"))).limit(1).count()
    if bad:
        raise RuntimeError("Reloaded model bundle does not reproduce the run's predictions")


def _ts_text(c: str) -> F.Column:
    """'YYYY-MM-DD HH:MM:SS' of a zone-less time, without going through a time zone."""
    return F.substring(F.col(c).cast("string"), 1, 19)


def _split_summary_struct(encoded: DataFrame) -> DataFrame:
    ts = _ts_text
    summ = split.split_summary(encoded)
    fields = []
    for sp in split.SPLITS:
        fields += [
            F.max(F.when(F.col("split") == sp, F.col("rows"))).alias(f"{sp}_rows"),
        ]
    for sp in split.SPLITS:
        fields += [
            F.max(F.when(F.col("split") == sp, ts("min_completed_at"))).alias(f"{sp}_min_ts"),
            F.max(F.when(F.col("split") == sp, ts("max_completed_at"))).alias(f"{sp}_max_ts"),
        ]
    return summ.agg(*fields)


def _metrics_row(evaluation: DataFrame) -> DataFrame:
    fields = []
    for sp in split.SPLITS:
        for m in ("rmse", "mae", "mape", "r2"):
            fields.append(F.max(F.when(F.col("split") == sp, F.col(m))).alias(f"{sp}_{m}"))
    fields += [
        F.max(F.when(F.col("split") == "test", F.col("under_10"))).alias("under_10"),
        F.max(F.when(F.col("split") == "test", F.col("under_30"))).alias("under_30"),
    ]
    return evaluation.agg(*fields)


def run_record(
    spark: SparkSession,
    paths: RunPaths,
    trained_at: str,
    dataset: DataFrame,
    encoded: DataFrame,
    evaluation: DataFrame,
    s: Settings,
    recorded_at: dt.datetime,
) -> DataFrame:
    """The one-row run record: settings, dataset counts, split summary and metrics."""
    summary = _split_summary_struct(encoded)
    metrics = _metrics_row(evaluation)
    row = dataset.crossJoin(summary).crossJoin(metrics)
    return row.select(
        F.lit(s.model_name).alias("model_name"),
        F.lit(paths.version).alias("model_version"),
        F.lit(trained_at).alias("trained_at_kst"),
        F.lit(paths.root).alias("storage_root"),
        F.lit(paths.model_path).alias("model_key"),
        F.lit(paths.metadata_path).alias("metadata_key"),
        F.lit(TARGET_COLUMN).alias("target"),
        F.array(*[F.lit(c) for c in FEATURE_COLUMNS]).alias("feature_columns"),
        F.array(*[F.lit(c) for c in CATEGORICAL_FEATURES]).alias("categorical_features"),
        F.array(*[F.lit(h) for h in s.allowed_hours]).alias("allowed_hours"),
        F.struct(
            F.lit(int(s.target_min_exclusive)).alias("target_min_exclusive"),
            F.lit(int(s.target_max_inclusive)).alias("target_max_inclusive"),
            F.array(*[F.lit(q) for q in s.quartiles_kept]).alias("quartiles_kept"),
        ).alias("filters"),
        F.struct("raw_rows", "processed_rows", F.col("unique_areas").alias("unique_sector_count")).alias("dataset"),
        F.struct(*[F.col(f.name) for f in RUN_HISTORY["split_summary"].dataType.fields]).alias("split_summary"),
        F.struct(*[F.col(m) for m in METRIC_NAMES]).alias("metrics"),
        ntz_literal(recorded_at).alias("recorded_at"),
    )


def version_recorded(history: DataFrame, model: str, version: str) -> bool:
    return history.where((F.col("model_name") == model) & (F.col("model_version") == version)).limit(1).count() > 0


@dataclasses.dataclass
class PublishedRun:
    paths: RunPaths
    trained_at: str
    run: train.TrainedRun
    lookups: DataFrame
    record: DataFrame
    summary: DataFrame
    replaced_attempt: str | None = None
    attempt: str | None = None


def prepare_run(
    spark: SparkSession, items: DataFrame, time_blocks: DataFrame, root: str, history: str, s: Settings = DEFAULT
) -> PublishedRun:
    """Everything before writing: version check, extract, validation, cleaning, training."""
    version, trained_at = version_of(s.as_of, s.utc_offset_hours)
    paths = RunPaths(root, s.model_name, version)
    if version_recorded(read_history(spark, history), s.model_name, version):
        raise VersionExistsError(f"{s.model_name} version {version} is already recorded")
    extracted = clean.stored_extract(extract.service_time_extract(items, s), s)
    cleaned = clean.clean_stored_extract(extracted, time_blocks, s)
    encoded = split.split_and_encode(cleaned, s)
    run = train.train_model(encoded, s)
    lookups = mean_lookups(encoded.where(F.col("split") == "train"))
    evaluation = train.evaluation(run)
    dataset = extracted.agg(F.count(F.lit(1)).alias("raw_rows")).crossJoin(
        encoded.agg(F.count(F.lit(1)).alias("processed_rows"), F.count_distinct("area").alias("unique_areas"))
    )
    recorded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    record = run_record(spark, paths, trained_at, dataset, encoded, evaluation, s, recorded_at).transform(checkpointed)
    summary = record.select(
        F.lit(True).alias("success"),
        "model_version",
        "trained_at_kst",
        F.col("model_key").alias("model_path"),
        F.col("metadata_key").alias("metadata_path"),
        F.col("dataset.raw_rows").alias("raw_rows"),
        F.col("dataset.processed_rows").alias("processed_rows"),
        F.col("dataset.unique_sector_count").alias("unique_areas"),
        *[F.col(f"metrics.{m}").alias(m) for m in ("test_rmse", "test_mae", "test_mape", "test_r2", "under_10", "under_30")],
    )
    return PublishedRun(paths, trained_at, run, lookups, record, summary)


def unrecorded_attempt(spark: SparkSession, model_path: str) -> str | None:
    """Attempt id of a bundle already at ``model_path`` (None when there is none).

    Called only for versions absent from the run history, so such a bundle belongs to an
    attempt that stopped before its commit and is invisible to every reader.
    """
    try:
        rows = spark.read.schema("attempt_id string").json(f"{model_path}/manifest").collect()
    except AnalysisException:
        return None
    return rows[0]["attempt_id"] if rows else "incomplete"


def write_run_files(spark: SparkSession, prepared: PublishedRun, time_blocks: DataFrame, s: Settings = DEFAULT) -> str:
    """Bundle, then metadata: the files of a run, not yet visible. Returns the attempt id.

    A bundle left by an unrecorded attempt of the same version is replaced component by
    component (each write overwrites its own folder, the manifest last), so the
    finished bundle comes from this attempt only.
    """
    prepared.replaced_attempt = unrecorded_attempt(spark, prepared.paths.model_path)
    attempt = write_bundle(spark, prepared.run, prepared.lookups, time_blocks, prepared.paths, s)
    metadata = prepared.record.drop("model_name", "metadata_key", "recorded_at")
    text = metadata.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).first()[0]
    write_text(spark, prepared.paths.metadata_path, text)
    prepared.attempt = attempt
    return attempt


def record_run(spark: SparkSession, prepared: PublishedRun, history: str) -> None:
    """Append the run's history row: the commit. Refuses a version recorded meanwhile.

    Of two runs of one version that arrive here together, only one is recorded.
    """
    model, version = prepared.paths.model, prepared.paths.version
    if version_recorded(read_history(spark, history), model, version):
        raise VersionExistsError(f"{model} version {version} is already recorded")
    try:
        commit_run(prepared.record, history, f"{model}-{version}")
    except FileExistsError as error:
        raise VersionExistsError(f"{model} version {version} is already recorded") from error


def daily_train_and_publish(
    spark: SparkSession, items: DataFrame, time_blocks: DataFrame, root: str, history: str, s: Settings = DEFAULT
) -> PublishedRun:
    """The scheduled run: extract, clean, split, encode, train, evaluate, publish, record."""
    prepared = prepare_run(spark, items, time_blocks, root, history, s)
    write_run_files(spark, prepared, time_blocks, s)
    record_run(spark, prepared, history)
    return prepared


def request_features(requests: DataFrame, hour_labels: DataFrame, lookups: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Model features of scoring requests: area, local weekday and hour of the planned
    arrival, hour block, and the fallback mean with the level it came from."""
    labels = F.broadcast(hour_labels.select(F.col("hour").alias("_lh"), F.col("block_label").alias("time_block")))
    rows = requests.select(
        "request_id",
        area_from_sector("sector_code").alias("area"),
        local_weekday("eta_at", s.utc_offset_hours).alias("weekday"),
        local_hour("eta_at", s.utc_offset_hours).alias("hour"),
    )
    rows = rows.join(labels, rows["hour"] == labels["_lh"], "left").drop("_lh")
    return attach_means(rows, lookups).select(
        "request_id", "area", "weekday", "hour", "time_block", "level", "encoded_mean"
    )


def score_requests_with_latest(
    spark: SparkSession, requests: DataFrame, history: str, model_name: str, s: Settings = DEFAULT
) -> DataFrame:
    """Predict service minutes per request with the model the run history names latest."""
    latest = latest_run_per_model(read_history(spark, history)).where(F.col("model_name") == model_name).collect()
    if not latest:
        raise RuntimeError(f"No published run of {model_name}")
    bundle = load_bundle(spark, latest[0]["model_key"])
    feats = request_features(requests, bundle.hour_labels, bundle.lookups, s)
    return boosting.predict_rows(bundle, feats).select(
        "request_id", "area", "weekday", "hour", "time_block", "encoded_mean", F.col("prediction").alias("predicted_minutes")
    )


def service_time_grid(spark: SparkSession, bundle: Bundle, s: Settings = DEFAULT) -> DataFrame:
    """The bundle's prediction for every train area, weekday 0-6 and operating hour."""
    cells = [(w, h) for w in range(7) for h in s.allowed_hours]
    areas = bundle.vocabulary.where(F.col("feature") == "area").select(F.col("value").alias("area"))
    grid = areas.select(
        "area",
        F.explode(F.array(*[F.struct(F.lit(w).alias("weekday"), F.lit(h).alias("hour")) for w, h in cells])).alias("_c"),
    ).select("area", "_c.weekday", "_c.hour")
    labels = F.broadcast(bundle.hour_labels.select(F.col("hour").alias("_lh"), F.col("block_label").alias("time_block")))
    grid = grid.join(labels, grid["hour"] == labels["_lh"], "left").drop("_lh")
    enc = attach_means(grid, bundle.lookups)
    return bundle.predict_cells(enc).select(
        "area", "weekday", "hour", "time_block", "encoded_mean", F.col("prediction").alias("predicted_minutes")
    )


# Reference SQL (DuckDB) over ``encoded`` (rows of split_and_encode), score_requests and
# time_blocks: request features with the train-only fallback mean.
REQUEST_FEATURE_ENCODING_SQL = """
WITH ab AS (SELECT area, time_block, avg(service_minutes) AS m FROM encoded WHERE split = 'train' GROUP BY ALL),
a AS (SELECT area, avg(service_minutes) AS m FROM encoded WHERE split = 'train' GROUP BY ALL),
b AS (SELECT time_block, avg(service_minutes) AS m FROM encoded WHERE split = 'train' GROUP BY ALL),
g AS (SELECT avg(service_minutes) AS m FROM encoded WHERE split = 'train'),
r AS (
  SELECT request_id, regexp_replace(sector_code, '[0-9]', '', 'g') AS area,
         CAST(isodow(eta_at + INTERVAL 9 HOUR) - 1 AS INTEGER) AS weekday,
         CAST(hour(eta_at + INTERVAL 9 HOUR) AS INTEGER) AS hour
  FROM score_requests
)
SELECT r.request_id, r.area, r.weekday, r.hour, tb.block_label AS time_block,
       CASE WHEN ab.m IS NOT NULL THEN 'area_block' WHEN a.m IS NOT NULL THEN 'area'
            WHEN b.m IS NOT NULL THEN 'block' ELSE 'global' END AS level,
       coalesce(ab.m, a.m, b.m, g.m) AS encoded_mean
FROM r
LEFT JOIN time_blocks tb ON tb.hour = r.hour
LEFT JOIN ab ON r.area = ab.area AND tb.block_label = ab.time_block
LEFT JOIN a ON r.area = a.area
LEFT JOIN b ON tb.block_label = b.time_block
CROSS JOIN g
"""

ENCODING_COVERAGE_REQUESTS_SQL = f"""
WITH f AS ({REQUEST_FEATURE_ENCODING_SQL})
SELECT level, count(*) AS requests, count(*) / (SELECT count(*) FROM f) AS share, count(DISTINCT area) AS distinct_areas
FROM f GROUP BY level
"""
