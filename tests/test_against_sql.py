"""Test that every job with an exact result matches its reference SQL query."""

import re

import pytest

from duewatch.crosscheck import list_crosscheck_names
from duewatch.jobs import JOBS
from tests.compare import assert_same_rows, expected_rows
from tests.helpers import get_physical_plan

EXACT_JOBS = sorted(list_crosscheck_names() & set(JOBS))

JOBS_WITH_LARGE_DATA_PATH = (
    "carrier_reliability_point_in_time",
    "feature_drift",
    "gold_incremental_refresh",
    "high_risk_reasons",
    "model_quality_monthly",
    "reroute_carrier_suggestion",
    "reroute_least_traffic_paths",
    "roc_auc_exact",
    "route_traffic_from_volume",
    "score_decile_gains",
    "shipment_status_history",
    "silver_enrichment",
    "stream_score_outcomes",
    "weather_at_order_time",
)

TIME_DEPENDENT_JOBS = (
    "bronze_upsert",
    "model_quality_monthly",
    "overdue_backlog_daily",
    "score_drift_monthly",
    "stream_daily_deliveries",
    "stream_score_outcomes",
    "weather_at_order_time",
)


def check(spark, name: str, data_dir: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    assert_same_rows(result_df, expected_rows(data_dir, name))
    assert not re.search("CartesianProduct|NestedLoop", get_physical_plan(result_df))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", JOBS_WITH_LARGE_DATA_PATH)
def test_large_data_path_matches_reference_sql(spark, odd_dir, name):
    check(spark, name, odd_dir)


@pytest.mark.parametrize("name", TIME_DEPENDENT_JOBS)
def test_results_are_independent_of_session_config(spark, set_conf, odd_dir, name):
    set_conf("spark.sql.session.timeZone", "Pacific/Auckland")
    set_conf("spark.sql.ansi.enabled", False)
    set_conf("spark.sql.adaptive.enabled", False)
    check(spark, name, odd_dir)
