"""Further queries compared with their DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from dwell import jobs
from dwell.plans import clean, extract, publish, reports, split


@pytest.fixture(scope="module")
def views(duck):
    duck.execute(f"CREATE OR REPLACE TEMP TABLE extracted AS {extract.SERVICE_TIME_EXTRACT_SQL}")
    duck.execute(f"CREATE OR REPLACE TEMP TABLE valid AS {clean.RANGE_VALID_SQL}")
    duck.execute(f"CREATE OR REPLACE TEMP TABLE cleaned AS {clean.CLEAN_TRAINING_ROWS_SQL}")
    duck.execute(f"CREATE OR REPLACE TEMP TABLE encoded AS {split.SPLIT_AND_ENCODE_SQL}")
    return duck


@pytest.mark.parametrize(
    "name,sql",
    [
        ("area_block_service_means", jobs.AREA_BLOCK_SERVICE_MEANS_SQL),
        ("dataset_summary", jobs.DATASET_SUMMARY_SQL),
        ("input_contract_report", clean.INPUT_CONTRACT_REPORT_SQL),
        ("previous_completion", extract.PREVIOUS_COMPLETION_SQL),
        ("split_summary", split.SPLIT_SUMMARY_SQL),
        ("target_mean_lookups", split.TARGET_MEAN_LOOKUPS_SQL),
        ("encoding_fallback_levels", split.ENCODING_FALLBACK_LEVELS_SQL),
        ("category_vocabulary", split.CATEGORY_VOCABULARY_SQL),
        ("request_feature_encoding", publish.REQUEST_FEATURE_ENCODING_SQL),
        ("encoding_coverage_requests", publish.ENCODING_COVERAGE_REQUESTS_SQL),
        ("item_quality_checks", reports.ITEM_QUALITY_CHECKS_SQL),
    ],
)
def test_query_matches_reference_sql(spark, root, views, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, root), views, sql)


def test_driver_stats_match_reference_sql(spark, root, views):
    views.execute(
        f"CREATE OR REPLACE TEMP TABLE valid_with_driver AS WITH extracted AS "
        f"({extract.service_time_extract_sql(with_driver=True)}) {clean.RANGE_VALID_SQL}"
    )
    assert_same_rows(jobs.driver_service_time_stats(spark, root), views, reports.DRIVER_SERVICE_TIME_STATS_SQL)
