"""Jobs over a folder of delivery tables: each takes (spark, root) and returns a DataFrame.

``root`` holds one ``<table>.parquet`` per table (see ``dwell.sources.tables``). Jobs run
with the default settings of ``dwell.settings``; the plan functions they call take other
settings where needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwell.plans import clean, extract, split
from dwell.settings import DEFAULT, Settings
from dwell.sources import read_table
from dwell.workspace import checkpointed, stored_rows

# The run after the change log: the next daily run sees the merged item table.
NEXT_DAY_AS_OF = dt.datetime(2026, 11, 3, 3, 0, 0)
THREE_DAYS = tuple(dt.datetime(2026, 11, day, 3) for day in (1, 2, 3))


def items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "delivery_items")


def time_blocks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "time_blocks")


# --- extraction -------------------------------------------------------------------------


def service_time_extract(spark: SparkSession, root: str, s: Settings = DEFAULT) -> DataFrame:
    """Per-stop service gaps within the lookback (see ``dwell.plans.extract``)."""
    return extract.service_time_extract(items(spark, root), s)


def driver_day_volume(spark: SparkSession, root: str) -> DataFrame:
    """Items per driver and local work day within the lookback, flagged when in the band."""
    return extract.driver_day_volume(items(spark, root))


def lag_input_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that qualify for gap computation, before ordering and the hour test."""
    return extract.lag_input_rows(items(spark, root))


def previous_completion(spark: SparkSession, root: str) -> DataFrame:
    """Stop index, previous qualifying completion and gap minutes per qualifying row."""
    stored = items(spark, root)
    return extract.previous_completion(extract.lag_input_rows(stored), extract.hot_routes(stored))


def local_calendar_fields(spark: SparkSession, root: str) -> DataFrame:
    """Local times, work date, weekday and hour of every stored item row."""
    return extract.local_calendar_fields(items(spark, root))


def area_from_sector(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct sector code with its area and item count."""
    return extract.area_from_sector_counts(items(spark, root))


# --- cleaning ---------------------------------------------------------------------------


def clean_training_rows(spark: SparkSession, root: str, s: Settings = DEFAULT) -> DataFrame:
    """Cleaned, trimmed and positioned gaps (see ``dwell.plans.clean``)."""
    return clean.clean_training_rows(service_time_extract(spark, root, s), time_blocks(spark, root), s)


def input_contract_report(spark: SparkSession, root: str) -> DataFrame:
    """Presence and non-NULL counts of the columns cleaning needs, on the extract."""
    return clean.input_contract_report(service_time_extract(spark, root))


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows surviving each cleaning stage of the extract."""
    return clean.cleaning_funnel(service_time_extract(spark, root))


def target_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles of range-valid service minutes."""
    return clean.target_quartiles(service_time_extract(spark, root))


def quartile_labels(spark: SparkSession, root: str) -> DataFrame:
    """Range-valid rows per quartile label."""
    return clean.quartile_labels(service_time_extract(spark, root))


def clean_exported_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The text-typed legacy export, parsed and cleaned like extracted gaps."""
    return clean.clean_exported_gaps(read_table(spark, root, "service_gap_exports"), time_blocks(spark, root))


def export_cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows surviving each cleaning stage of the legacy export."""
    return clean.export_cleaning_funnel(read_table(spark, root, "service_gap_exports"))


# --- split and encoding -----------------------------------------------------------------


def split_and_encode(spark: SparkSession, root: str, s: Settings = DEFAULT) -> DataFrame:
    """Chronological split with train-only mean features."""
    return split.encoded_columns(split.split_and_encode(clean_training_rows(spark, root, s), s))


def _encoded(spark: SparkSession, root: str, s: Settings = DEFAULT) -> DataFrame:
    return split.split_and_encode(clean_training_rows(spark, root, s), s)


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows and time range of each split."""
    return split.split_summary(_encoded(spark, root))


def target_mean_lookups(spark: SparkSession, root: str) -> DataFrame:
    """The four train-only mean tables as one table."""
    return split.target_mean_lookups(_encoded(spark, root))


def encoding_fallback_levels(spark: SparkSession, root: str) -> DataFrame:
    """How often encoding falls back to coarser means, per split."""
    return split.encoding_fallback_levels(_encoded(spark, root))


def baseline_metrics_by_split(spark: SparkSession, root: str) -> DataFrame:
    """The encoded mean scored as the prediction on each split."""
    return split.baseline_metrics_by_split(_encoded(spark, root))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Extracted rows, cleaned rows and distinct areas after cleaning."""
    extracted = clean.stored_extract(service_time_extract(spark, root))
    cleaned = clean.clean_stored_extract(extracted, time_blocks(spark, root))
    raw = extracted.agg(F.count(F.lit(1)).alias("raw_rows"))
    done = cleaned.agg(F.count(F.lit(1)).alias("processed_rows"), F.count_distinct("area").alias("unique_areas"))
    return raw.crossJoin(done)


# --- reports ----------------------------------------------------------------------------


def area_block_service_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean service minutes per area and hour block over range-valid gaps (no trim)."""
    valid = clean.range_valid_rows(service_time_extract(spark, root))
    blocks = F.broadcast(time_blocks(spark, root).select("hour", F.col("block_label").alias("time_block")))
    return (
        valid.join(blocks, "hour", "left")
        .groupBy("area", "time_block")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.col("service_minutes").cast("double")).alias("mean_minutes"))
    )


# --- training ---------------------------------------------------------------------------


def trained_run(spark: SparkSession, root: str, s: Settings = DEFAULT):
    """Extract, clean, split, encode and train at the settings' as_of."""
    from dwell.plans import train

    return train.train_model(_encoded(spark, root, s), s)


def train_and_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the early-stopped model on train, valid and test."""
    from dwell.plans import train

    return train.evaluation(trained_run(spark, root))


def learning_curve(spark: SparkSession, root: str) -> DataFrame:
    """Train and valid RMSE after each boosting round."""
    from dwell.plans import train

    return train.learning_curve(spark, trained_run(spark, root))


def early_stopping_round(spark: SparkSession, root: str) -> DataFrame:
    """Best round, stopping round and best validation RMSE."""
    from dwell.plans import train

    return train.early_stopping_round(spark, trained_run(spark, root))


def predict_all_splits(spark: SparkSession, root: str) -> DataFrame:
    """Prediction and percentage error for every cleaned row."""
    from dwell.plans import train

    return train.predict_all_splits(trained_run(spark, root))


def model_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Model RMSE against the encoded mean and the train mean per split."""
    from dwell.plans import train

    return train.model_vs_baseline(trained_run(spark, root))


def residuals_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Test residuals of the model per area."""
    from dwell.plans import train

    return train.residuals_by_area(trained_run(spark, root))


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Area, weekday and hour values seen in train, with counts and codes."""
    from dwell.plans import train

    return train.vocabulary_of(_encoded(spark, root))


# --- publishing and scoring -------------------------------------------------------------


def _publish(spark: SparkSession, root: str, storage: str | None = None, s: Settings = DEFAULT):
    """Publish a run under ``storage``, by default a fresh folder of the session's checkpoint folder."""
    from dwell.plans import publish
    from dwell.workspace import new_folder

    storage = storage or new_folder(spark, "models")
    prepared = publish.daily_train_and_publish(
        spark, items(spark, root), time_blocks(spark, root), storage, publish.history_path(storage), s
    )
    return storage, prepared


def daily_train_and_publish(
    spark: SparkSession, root: str, storage: str | None = None, s: Settings = DEFAULT
) -> DataFrame:
    """The scheduled end-to-end run.

    Runs given the same ``storage`` share one run history there, and each day's run becomes the
    latest; ``s`` carries the as-of time and the model name. Without ``storage`` the run is
    published into a fresh folder.
    """
    _, prepared = _publish(spark, root, storage, s)
    return prepared.summary


def publish_model_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Publish a run, reload its bundle, verify it and list what it holds."""
    from dwell.plans import publish

    _, prepared = _publish(spark, root)
    bundle = publish.load_bundle(spark, prepared.paths.model_path)
    publish.verify_bundle(bundle, prepared.run)
    return publish.bundle_entries(bundle)


def score_requests_with_latest(spark: SparkSession, root: str) -> DataFrame:
    """Publish the default run, then score every request with the latest published model."""
    from dwell.plans import publish

    storage, _ = _publish(spark, root)
    requests = read_table(spark, root, "score_requests")
    return publish.score_requests_with_latest(spark, requests, publish.history_path(storage), DEFAULT.model_name)


def route_arrival_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Publish the default run, then forecast with it when planned routes reach their stops."""
    from dwell.plans import forecast, publish

    storage, _ = _publish(spark, root)
    requests = read_table(spark, root, "score_requests").dropDuplicates(["request_id"])
    scored = publish.score_requests_with_latest(spark, requests, publish.history_path(storage), DEFAULT.model_name)
    stops = requests.select("request_id", "route_id", "stop_seq", "eta_at").join(scored.select("request_id", "predicted_minutes"), "request_id")
    return forecast.route_arrivals(stops)


def consecutive_daily_runs(
    spark: SparkSession, root: str, storage: str | None = None, days: tuple[dt.datetime, ...] = THREE_DAYS, s: Settings = DEFAULT
) -> DataFrame:
    """The scheduled run on consecutive days into one storage root, each on the items known by then.

    Returns the runs of the shared history with the version each one followed. A later session
    that is given the same ``storage`` continues that history; a day already recorded is refused.
    """
    from dwell.operators.changes import items_known_at
    from dwell.plans import publish
    from dwell.sources.history import read_history, run_sequence
    from dwell.workspace import new_folder

    storage = storage or new_folder(spark, "models")
    history = publish.history_path(storage)
    for day in days:
        known = stored_rows(items_known_at(items(spark, root), changes(spark, root), day), "items")
        publish.daily_train_and_publish(spark, known, time_blocks(spark, root), storage, history, s.with_as_of(day))
    return run_sequence(read_history(spark, history).where(F.col("model_name") == s.model_name)).drop("model_name")


def live_accuracy_after_publish(spark: SparkSession, root: str, s: Settings = DEFAULT) -> DataFrame:
    """Publish a run, then score its stored model on deliveries completed until the next daily run."""
    from dwell.plans import live, publish

    _, prepared = _publish(spark, root, s=s)
    bundle = publish.load_bundle(spark, prepared.paths.model_path)
    return live.live_accuracy(bundle, service_time_extract_current(spark, root), s.as_of, NEXT_DAY_AS_OF, s)


def service_time_grid(spark: SparkSession, root: str) -> DataFrame:
    """Prediction table for every train area, weekday and operating hour of the latest run."""
    from dwell.plans import publish

    _, prepared = _publish(spark, root)
    bundle = publish.load_bundle(spark, prepared.paths.model_path)
    return publish.service_time_grid(spark, bundle)


def request_feature_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Scoring requests turned into model features with train-only fallback means."""
    from dwell.operators.encoding import mean_lookups
    from dwell.plans import publish

    encoded = _encoded(spark, root)
    lookups = mean_lookups(encoded.where(F.col("split") == "train"))
    return publish.request_features(read_table(spark, root, "score_requests"), time_blocks(spark, root), lookups)


def encoding_coverage_requests(spark: SparkSession, root: str) -> DataFrame:
    """Share of requests served by each fallback level, with distinct areas."""
    feats = request_feature_encoding(spark, root)
    total = feats.agg(F.count(F.lit(1)).alias("_n"))
    return (
        feats.groupBy("level")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("area").alias("distinct_areas"))
        .crossJoin(F.broadcast(total))
        .select("level", "requests", (F.col("requests") / F.col("_n")).alias("share"), "distinct_areas")
    )


# --- run history ------------------------------------------------------------------------


def run_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_history")


def latest_run_per_model(spark: SparkSession, root: str) -> DataFrame:
    """Each model's current run: the one recorded last."""
    from dwell.sources.history import latest_run_per_model as latest

    return latest(run_history(spark, root))


# --- operational reports ----------------------------------------------------------------


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return clean.range_valid_rows(service_time_extract(spark, root))


def area_hour_service_profile(spark: SparkSession, root: str) -> DataFrame:
    """Volume, mean, median and 90th percentile of service minutes per area, weekday, hour."""
    from dwell.plans import reports

    return reports.area_hour_service_profile(_valid(spark, root))


def driver_service_time_stats(spark: SparkSession, root: str) -> DataFrame:
    """Drivers ranked by mean service minutes per stop."""
    from dwell.plans import reports

    valid = clean.range_valid_rows(extract.service_gaps(items(spark, root)))
    return reports.driver_service_time_stats(valid)


def route_day_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per route: drivers, outcomes, first and last completion and span."""
    from dwell.plans import reports

    return reports.route_day_summary(items(spark, root))


def failure_rate_by_area_hour(spark: SparkSession, root: str) -> DataFrame:
    """Failure rate per area and local hour within the lookback."""
    from dwell.plans import reports

    return reports.failure_rate_by_area_hour(items(spark, root))


def sector_daily_volume_top(spark: SparkSession, root: str) -> DataFrame:
    """The five busiest sectors of each work day."""
    from dwell.plans import reports

    return reports.sector_daily_volume_top(items(spark, root))


def daily_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Items, distinct items and drivers per work day and status."""
    from dwell.plans import reports

    return reports.daily_status_counts(items(spark, root))


def weekly_service_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each area's weekly mean service minutes against the week before."""
    from dwell.plans import reports

    return reports.weekly_service_drift(_valid(spark, root))


def item_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each data-quality check of the item table."""
    from dwell.plans import reports

    return reports.item_quality_checks(items(spark, root))


def late_and_anomalous_completions(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries with implausible completion times and the reason."""
    from dwell.plans import reports

    return reports.late_and_anomalous_completions(items(spark, root))


def duplicate_item_report(spark: SparkSession, root: str) -> DataFrame:
    """Item ids stored more than once and whether the copies agree."""
    from dwell.plans import reports

    return reports.duplicate_item_report(items(spark, root))


def run_metric_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each model's test RMSE across runs, flagging regressions."""
    from dwell.plans import reports

    return reports.run_metric_trend(run_history(spark, root))


def missing_run_days(spark: SparkSession, root: str) -> DataFrame:
    """Days without a recorded run between a model's first and last run."""
    from dwell.plans import reports

    return reports.missing_run_days(run_history(spark, root))


def approx_service_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate service-minute percentiles per area in one pass."""
    from dwell.plans import reports

    return reports.approx_service_quantiles(_valid(spark, root))


def approx_distinct_drivers_per_area_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct drivers per area and work day, with exact item counts."""
    from dwell.plans import reports

    return reports.approx_distinct_drivers_per_area_day(items(spark, root))


def approx_heavy_sectors(spark: SparkSession, root: str) -> DataFrame:
    """Sector codes holding at least 1% of all items, from mergeable heavy-hitter summaries."""
    from dwell.operators.sketches import heavy_hitters

    return heavy_hitters(items(spark, root), "sector_code", threshold=0.01, slack=0.001)


# --- change log -------------------------------------------------------------------------


def changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "delivery_item_changes")


def change_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct changes with their copies and arrival rank."""
    from dwell.operators import changes as ch

    return ch.change_log_dedup(changes(spark, root))


def merged_items(spark: SparkSession, root: str) -> DataFrame:
    """The merged current item table, written under the checkpoint folder and read back."""
    from dwell.operators import changes as ch
    from dwell.workspace import new_folder

    path = new_folder(spark, "current_items")
    ch.current_item_state(items(spark, root), changes(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def current_item_state(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot plus change log: each surviving item's current row."""
    return merged_items(spark, root)


def service_time_extract_current(spark: SparkSession, root: str) -> DataFrame:
    """Service gaps from the merged item table at the next daily run."""
    from dwell.sources.tables import ITEM_COLUMNS

    current = merged_items(spark, root).select(*ITEM_COLUMNS)
    return extract.service_time_extract(current, DEFAULT.with_as_of(NEXT_DAY_AS_OF))


def explain_gap_changes(spark: SparkSession, root: str) -> DataFrame:
    """Service gaps that differ between this run and the next daily run, with the cause."""
    from dwell.plans import compare

    return compare.explain_gap_changes(items(spark, root), changes(spark, root), DEFAULT, DEFAULT.with_as_of(NEXT_DAY_AS_OF))


def item_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every item with its validity interval."""
    from dwell.operators import changes as ch

    return ch.item_version_history(items(spark, root), changes(spark, root))


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of status changes between consecutive item versions."""
    from dwell.operators import changes as ch

    return ch.status_transition_counts(ch.item_version_history(items(spark, root), changes(spark, root)))


# --- streaming --------------------------------------------------------------------------
#
# Each job processes what has arrived and stops. Called again with the same ``work`` folder it
# resumes after the last finished batch; without one it starts afresh.


def stream_item_state_upsert(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stream the change feed into the current item table; returns the final table."""
    from dwell.sources import stream_table
    from dwell.streaming.items import stream_items
    from dwell.workspace import new_folder

    work = work or new_folder(spark, "item_state_stream")
    return stream_items(spark, stream_table(spark, root, "delivery_item_changes"), items(spark, root), work).items()


def stream_completions_per_area_15min(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Completions per area and local 15-minute window from the change stream."""
    from dwell.sources import stream_table
    from dwell.streaming import jobs as sj
    from dwell.workspace import new_folder

    work = work or new_folder(spark, "completions_stream")
    sj.stream_completions(stream_table(spark, root, "delivery_item_changes"), work)
    return sj.completions_per_area_15min(spark, work)


def stream_ingest_lag_monitor(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Arrival delay of the change feed per ingest hour."""
    from dwell.sources import stream_table
    from dwell.streaming import jobs as sj
    from dwell.workspace import new_folder

    work = work or new_folder(spark, "ingest_lag_stream")
    sj.stream_ingest_lag(stream_table(spark, root, "delivery_item_changes"), work)
    return sj.ingest_lag_monitor(spark, work)


def stream_latest_run(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Each model's latest run, maintained from the run-history stream."""
    from dwell.sources import stream_table
    from dwell.streaming import jobs as sj
    from dwell.workspace import new_folder

    work = work or new_folder(spark, "latest_run_stream")
    sj.stream_run_history(stream_table(spark, root, "run_history"), work)
    return sj.latest_run_from_stream(spark, work)


def weekly_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Expanding-window weekly backtest of the model against the encoded-mean baseline."""
    from dwell.plans import backtest

    return backtest.weekly_backtest(spark, clean_training_rows(spark, root))


def incremental_gap_table_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Yesterday's stored gap table refreshed for the next run by recomputing only the
    routes the change log and the moving cutoff can affect; written and read back."""
    from dwell.operators import changes as ch
    from dwell.plans import incremental
    from dwell.sources.tables import ITEM_COLUMNS
    from dwell.workspace import new_folder

    work = new_folder(spark, "gap_table")
    snapshot = items(spark, root)
    log = changes(spark, root)
    extract.service_time_extract(snapshot, DEFAULT).write.parquet(f"{work}/v1")
    current = ch.current_item_state(snapshot, log).select(*ITEM_COLUMNS).transform(checkpointed)
    refreshed = incremental.refresh_gaps(
        spark.read.parquet(f"{work}/v1"), snapshot, current, log, DEFAULT, DEFAULT.with_as_of(NEXT_DAY_AS_OF)
    )
    refreshed.write.parquet(f"{work}/v2")
    return spark.read.parquet(f"{work}/v2")


def stream_service_gaps(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Service gaps kept current from the change stream, route by route."""
    from dwell.sources import stream_table
    from dwell.streaming import gaps
    from dwell.workspace import new_folder

    work = work or new_folder(spark, "gap_stream")
    return gaps.stream_service_gaps(
        spark, stream_table(spark, root, "delivery_item_changes"), items(spark, root), work, DEFAULT.with_as_of(NEXT_DAY_AS_OF)
    )


def quarantine_bad_export_rows(spark: SparkSession, root: str) -> DataFrame:
    """Export rows cleaning drops before the trim, with the first reason, written to their own table."""
    from dwell.workspace import new_folder

    path = new_folder(spark, "export_quarantine")
    clean.quarantine_export_rows(read_table(spark, root, "service_gap_exports")).write.parquet(path)
    return spark.read.parquet(path)


def route_gap_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Timed stops whose gap is over three times their route's median gap."""
    from dwell.plans import reports

    return reports.route_gap_outliers(service_time_extract(spark, root))


# Reference SQL (DuckDB): ``valid`` is the view of range-valid extracted rows, ``extracted``
# and ``cleaned`` the views of the extract and of the cleaned rows.
AREA_BLOCK_SERVICE_MEANS_SQL = """
SELECT v.area, tb.block_label AS time_block, count(*) AS rows, avg(v.service_minutes) AS mean_minutes
FROM valid v LEFT JOIN time_blocks tb ON tb.hour = v.hour GROUP BY 1, 2
"""

DATASET_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM extracted) AS raw_rows, (SELECT count(*) FROM cleaned) AS processed_rows,
       (SELECT count(DISTINCT area) FROM cleaned) AS unique_areas
"""
