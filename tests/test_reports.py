"""Tests for report jobs against hand-computed or brute-force expected results."""

from collections import defaultdict
from datetime import date
from math import log
from statistics import fmean

import pytest

from duewatch.jobs import JOBS
from tests.helpers import collect_by_key
from tests.made_up import LATE, NAN, make_rows, score, make_shipment, write_tables

LAST_YEAR = {"order_date": date(2023, 3, 4)}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a job on four shipments, of which S0 and S2 are late."""
    scores = [score(n, f"S{n}", value) for n, value in enumerate([0.9, 0.6, 0.3, 0.1])]
    data_dir = write_tables(
        tmp_path_factory.mktemp("reports"),
        shipments_raw=[
            make_shipment("S0", distance_km=100) | LATE | LAST_YEAR,
            make_shipment("S1", distance_km=300, origin_city="Zélkova") | LAST_YEAR,
            make_shipment("S2", distance_km=200, destination_city="Zélkova") | LATE,
            make_shipment(
                "S3", carrier="Slow", origin_city=" ZÉLKOVA", shipping_mode=" "
            ),
        ],
        score_log=[*scores, score(9, "S0", 0.05, hour=-24 * 300)],
        weather_risk=make_rows(
            "weather_risk", ("Alder", 1.0, "Fog"), ("alder ", NAN, "Hail")
        ),
        carrier_reliability=make_rows("carrier_reliability", ("Swift", 1.5, 0.0)),
    )
    return lambda job_name: JOBS[job_name](spark, data_dir)


def test_decile_gains_accumulate_late_shipments_by_descending_score(run):
    actual = collect_by_key(
        run("score_decile_gains"), "decile", "avg_risk_score", "captured_share"
    )
    assert actual == {1: (0.9, 0.5), 3: (0.6, 0.5), 6: (0.3, 1), 8: (0.1, 1)}


def test_score_equal_to_threshold_is_flagged(run):
    metrics = ("true_positives", "true_negatives", "alert_precision", "alert_recall")
    actual = collect_by_key(run("threshold_tradeoff"), "threshold_percent", *metrics)
    assert actual[30] == (2, 1, 2 / 3, 1)
    assert (actual[35], actual[95]) == ((1, 1, 0.5, 0.5), (0, 2, None, 0))


def test_stability_index_smooths_empty_bins(run):
    current = [(0.5 + (bin_index in (1, 3, 6, 9))) / 9 for bin_index in range(10)]
    baseline = [(0.5 + (bin_index == 0)) / 6 for bin_index in range(10)]
    expected_psi = sum((p - q) * log(p / q) for p, q in zip(current, baseline))
    actual = collect_by_key(
        run("score_drift_monthly"), "scored_month", "scores", "stability_index"
    )
    assert actual == {date(2024, 3, 1): (4, pytest.approx(expected_psi))}


def test_feature_drift_reports_ks_distance_between_years(run):
    actual = collect_by_key(
        run("feature_drift"), "feature", "baseline_rows", "current_rows", "ks_distance"
    )
    assert (actual["distance_km"], actual["shipment_weight_kg"]) == (
        (2, 2, 0.5),
        (2, 2, 0),
    )


def test_scorecard_ranks_carriers_by_delay_rate(run):
    metrics = (
        "shipments",
        "delay_rate",
        "p90_delay_days",
        "month_rank",
        "previous_delay_rate",
    )
    actual = collect_by_key(run("carrier_monthly_scorecard"), "carrier", *metrics)
    assert actual == {"Swift": (3, 2 / 3, 2, 2, None), "Slow": (1, 0, 0, 1, None)}


def test_lookup_validation_reports_each_violation(run):
    assert {
        (row.first_key, row.problem) for row in run("lookup_validation").collect()
    } == {
        ("Alder", "similar_key"),
        ("alder ", "similar_key"),
        ("alder ", "missing"),
        ("alder ", "unknown_type"),
        ("Swift", "out_of_range"),
    }


def test_name_repair_uses_most_frequent_spelling_across_origins_and_destinations(run):
    columns = ("origin_city", "shipping_mode", "repaired_values")
    actual = collect_by_key(run("shipment_name_repair"), "shipment_id", *columns)
    assert (actual["S1"], actual["S3"]) == (
        ("Zélkova", "Road", 0),
        ("Zélkova", None, 2),
    )


@pytest.mark.parametrize("huge", [False, True])
def test_calibration_matches_isotonic_min_max_formula(
    spark, request, odd_dir, odd_tables, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    log_rows = sorted(
        odd_tables["score_log"], key=lambda row: (row["scored_at"], row["score_id"])
    )
    latest = {
        (r["model_version"], r["shipment_id"]): r["delay_risk_score"] for r in log_rows
    }
    latest = {
        key: value
        for key, value in latest.items()
        if value is not None and 0 <= value <= 1
    }
    labels = {
        row["shipment_id"]: row["actual_delivery_date"] > row["expected_delivery_date"]
        for row in odd_tables["shipments_raw"]
        if row["actual_delivery_date"] and row["expected_delivery_date"]
    }
    labelled = defaultdict(list)
    for (version, shipment_id), value in latest.items():
        if shipment_id in labels:
            labelled[version].append((value, labels[shipment_id]))

    def calibrate(version: str, value: float) -> float | None:
        points = sorted({point for point, _ in labelled[version]})
        if not points:
            return None
        floor_point = max(
            (point for point in points if point <= value), default=points[0]
        )
        return max(
            min(
                fmean(
                    label for point, label in labelled[version] if low <= point <= high
                )
                for high in points[points.index(floor_point) :]
            )
            for low in points[: points.index(floor_point) + 1]
        )

    calibrated = JOBS["score_calibration"](spark, odd_dir).collect()
    assert len(calibrated) == len(latest)
    actual = {
        (row.model_version, row.shipment_id): row.calibrated_score for row in calibrated
    }
    assert actual == pytest.approx(
        {key: calibrate(key[0], value) for key, value in latest.items()}
    )


def test_calibration_returns_no_rows_for_empty_input(spark, empty_dir):
    assert JOBS["score_calibration"](spark, empty_dir).isEmpty()
