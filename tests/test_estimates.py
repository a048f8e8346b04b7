"""Test that approximate and iterative jobs stay within their documented error bounds."""

import numpy as np
import pytest

from duewatch.plans.features.profile import PERCENTILES, feature_quantiles_approx
from duewatch.plans.monitoring.drift import (
    distinct_shipments_approx,
    compute_scoring_volume,
)
from duewatch.plans.monitoring.performance import roc_auc_approx
from duewatch.plans.operations.carriers import (
    carrier_route_delay_effects,
    compute_route_adjusted_rates,
)
from duewatch.settings import CONTINUOUS_FEATURES
from duewatch.sources.inputs import Inputs
from tests.brute_force import pairwise_auc, ridge_carrier_rates
from tests.compare import assert_same_rows, expected_rows, run_sql
from tests.helpers import collect_by_key
from tests.made_up import LATE, make_df, make_shipment


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_approx_roc_auc_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    decisions_pdf = expected_rows(data_dir, "delivery_risk_decisions").to_pandas()
    exact_auc = pairwise_auc(decisions_pdf.delay_risk_score, decisions_pdf.is_late)
    assert [tuple(row) for row in roc_auc_approx(spark, data_dir).collect()] == [
        (
            sum(decisions_pdf.is_late == 1),
            sum(decisions_pdf.is_late == 0),
            pytest.approx(exact_auc, abs=0.002),
        )
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    usable_pdf = expected_rows(data_dir, "usable_rows").to_pandas()
    quantiles_pdf = feature_quantiles_approx(spark, data_dir).toArrow().to_pandas()
    assert len(quantiles_pdf) == len(
        CONTINUOUS_FEATURES
    ) * usable_pdf.is_late.nunique() * len(PERCENTILES)

    for (feature, label), group in quantiles_pdf.sort_values("percentile").groupby(
        ["feature", "is_late"]
    ):
        values = usable_pdf[usable_pdf.is_late == label][feature].to_numpy()
        assert tuple(group.percentile) == PERCENTILES
        assert group.quantile_value.is_monotonic_increasing
        for row in group.itertuples():
            assert row.shipments == len(values) and row.quantile_value in values
            assert np.mean(values < row.quantile_value) <= row.percentile / 100 + 0.002
            assert np.mean(values <= row.quantile_value) >= row.percentile / 100 - 0.002


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_approx_distinct_count_is_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT model_version, date_trunc('month', scored_at)::DATE AS scored_month,
            count(*), count(DISTINCT shipment_id)
        FROM score_log GROUP BY model_version, ROLLUP (scored_month)"""
    exact = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    actual = {
        row[:2]: row[2:] for row in distinct_shipments_approx(spark, data_dir).collect()
    }
    assert actual == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact
    }


def test_approx_distinct_count_is_unaffected_by_duplicates_and_partitioning(
    spark, medium_dir
):
    log_df = Inputs(spark, medium_dir).read("score_log")
    duplicated_volume_df = compute_scoring_volume(log_df.union(log_df).repartition(5))
    assert_same_rows(
        duplicated_volume_df.drop("log_rows"),
        compute_scoring_volume(log_df).drop("log_rows"),
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_carrier_effects_match_exact_ridge_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf = expected_rows(data_dir, "distinct_shipments").to_pandas()
    pdf = pdf.dropna(subset=["carrier", "origin_city", "destination_city", "is_late"])
    rows = list(
        zip(pdf.carrier, zip(pdf.origin_city, pdf.destination_city), pdf.is_late)
    )
    adjusted_rates = ridge_carrier_rates(rows, penalty=10)

    rates_df = carrier_route_delay_effects(spark, data_dir)
    assert collect_by_key(
        rates_df, "carrier", "shipments", "delay_rate", "adjusted_delay_rate"
    ) == {
        carrier: pytest.approx(
            (len(labels), labels.mean(), adjusted_rates[carrier]), abs=1e-8
        )
        for carrier, labels in pdf.groupby("carrier").is_late
    }


def test_empty_input_returns_no_carrier_effects(spark, empty_dir):
    assert carrier_route_delay_effects(spark, empty_dir).isEmpty()


def test_adjusted_rates_correct_for_route_confounding(spark):
    late_and_total_counts = {
        ("Good", "Marsh"): (90, 180),
        ("Poor", "Marsh"): (16, 20),
        ("Good", "Plain"): (0, 20),
        ("Poor", "Plain"): (36, 180),
    }
    rows = [
        make_shipment(f"{carrier}{city}{n}", carrier=carrier, origin_city=city)
        | (LATE if n < late else {})
        for (carrier, city), (late, total) in late_and_total_counts.items()
        for n in range(total)
    ]
    rates_df = compute_route_adjusted_rates(make_df(spark, "shipments_raw", rows))
    good, poor = rates_df.orderBy("carrier").collect()
    assert good.delay_rate > poor.delay_rate
    assert good.adjusted_delay_rate < poor.adjusted_delay_rate
