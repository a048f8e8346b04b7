"""Tests that physical plans scale to large inputs: shuffles, scans, pruning and pushdown."""

import re

import pytest

from duewatch.jobs import JOBS
from duewatch.plans.features.lookups import HISTORY_CUTOFF, build_carrier_lookup
from duewatch.plans.layers.bronze import select_valid_shipments, parse_lines
from duewatch.plans.layers.decisions import (
    compute_decisions,
    load_lookups_and_forest,
    build_review_list,
)
from duewatch.plans.layers.gold import gold_from_inputs
from duewatch.plans.maintenance.status_history import build_status_periods
from duewatch.sources.inputs import Inputs
from tests.helpers import get_physical_plan


@pytest.fixture(autouse=True)
def no_broadcast_by_chance(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def inputs(spark, small_dir):
    return Inputs(spark, small_dir)


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_decisions_are_computed_without_shuffle(inputs):
    _, forest = load_lookups_and_forest(inputs)
    plan = get_physical_plan(
        build_review_list(compute_decisions(gold_from_inputs(inputs), forest))
    )
    assert steps(plan, "Exchange") == 0
    assert steps(plan, "BroadcastHashJoin") == 3
    assert steps(plan, "ArrowEvalPython") == 1
    assert steps(plan, "TakeOrderedAndProject") == 1
    assert "shipping_mode" not in plan


def test_parsing_splits_each_line_only_once(inputs):
    plan = get_physical_plan(
        select_valid_shipments(parse_lines(inputs.read("shipment_lines")))
    )
    assert plan.count("split(") == 1
    assert steps(plan, "Exchange") == 0


def test_shipment_count_reads_only_id_column(spark, small_dir):
    plan = get_physical_plan(JOBS["dashboard_total_shipments"](spark, small_dir))
    assert "ReadSchema: struct<shipment_id:string>" in plan
    assert steps(plan, "Sort") == 0


def test_cutoff_filter_is_pushed_down_to_file_scan(inputs):
    plan = get_physical_plan(
        build_carrier_lookup(inputs.read("shipments_raw"), HISTORY_CUTOFF)
    )
    assert "LessThan(actual_delivery_date,2024-07-01)" in plan
    assert "destination_city" not in plan


def test_status_periods_use_one_shuffle_without_hot_keys(inputs):
    assert (
        steps(
            get_physical_plan(build_status_periods(inputs.read("shipment_updates"))),
            "Exchange",
        )
        == 1
    )


def test_worklist_applies_per_depot_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        JOBS["open_shipment_worklist"](spark, small_dir)
    )


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("dashboard_delay_rate_by_risk", 2, 3),
        ("dashboard_risky_shipments", 1, 1),
        ("feature_profile", 4, 2),
        ("gold_null_check", 4, 1),
        ("risk_category_migration", 2, 3),
        ("shipment_rule_violations", 1, 2),
        ("shipments_needing_action", 1, 1),
        ("skipped_shipments", 1, 1),
    ],
)
def test_tables_are_scanned_once_and_joins_reuse_shuffles(
    spark, small_dir, name, scans, shuffles
):
    plan = get_physical_plan(JOBS[name](spark, small_dir))
    assert (steps(plan, "Scan parquet"), steps(plan, "Exchange")) == (scans, shuffles)
