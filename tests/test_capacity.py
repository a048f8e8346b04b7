"""Test that the reroute plan satisfies all capacity constraints at minimum cost."""

import random
from collections import Counter
from itertools import product

import pytest

from duewatch.plans.operations.capacity import (
    select_optimal_reroutes,
    reroute_capacity_plan,
)
from duewatch.sources.literals import create_literal_df
from tests.helpers import collect_by_key
from tests.made_up import NAN, make_rows, score, make_shipment, write_tables
from tests.test_operations import OPEN, make_carrier_history

LANE = "origin_state string, destination_state string"


def total_gain(
    candidates: list[tuple], offers: dict[str, tuple], assignment: tuple
) -> float:
    """Return the total gain of a carrier assignment, or -1 if it violates a constraint."""
    reroutes = [
        (current, break_even, new)
        for (*_, current, break_even), new in zip(candidates, assignment)
        if new
    ]
    exceeds_capacity = any(
        n > offers[new][0] for new, n in Counter(filter(None, assignment)).items()
    )
    if exceeds_capacity or any(current == new for current, _, new in reroutes):
        return -1
    return sum(break_even - offers[new][1] for _, break_even, new in reroutes)


def test_reroute_gain_matches_brute_force_optimum(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(3)
    rates = [n / 8 for n in range(1, 9)]
    lanes = [(str(number), "South") for number in range(300)]
    candidates = {
        lane: [
            (
                f"{lane[0]}-{n}",
                *lane,
                rng.choice(["A", "A", "B", "C", None]),
                rng.choice(rates),
            )
            for n in range(rng.randint(0, 5))
        ]
        for lane in lanes
    }
    offers_by_lane = {
        lane: {
            name: (rng.choice([1, 1, 2, 2**40]), rng.choice(rates[:5]))
            for name in rng.sample("ABC", rng.randint(0, 3))
        }
        for lane in lanes
    }
    candidate_rows = [row for lane in lanes for row in candidates[lane]]
    offer_rows = [
        (*lane, name, *offer)
        for lane in lanes
        for name, offer in offers_by_lane[lane].items()
    ]
    reroutes_df = select_optimal_reroutes(
        create_literal_df(
            spark,
            f"shipment_id string, {LANE}, carrier string, break_even double",
            candidate_rows,
        ),
        create_literal_df(
            spark, f"{LANE}, new_carrier string, slots bigint, rate double", offer_rows
        ),
    )
    new_carriers = collect_by_key(reroutes_df, "shipment_id", "new_carrier")
    for lane in lanes:
        rows, offers = candidates[lane], offers_by_lane[lane]
        assignments = product([None, *offers], repeat=len(rows))
        max_gain = max(
            total_gain(rows, offers, assignment) for assignment in assignments
        )
        assert (
            total_gain(rows, offers, tuple(new_carriers.get(row[0]) for row in rows))
            == max_gain
        )


def test_plan_prioritizes_highest_risk_and_ignores_invalid_offers_and_tariffs(
    spark, tmp_path
):
    risks = {"worst": 0.95, "unscored": NAN, "next": 0.75, "safe": 0.1, "east": 0.9}
    open_shipments = [make_shipment(key, carrier="Slow") | OPEN for key in risks]
    open_shipments[-1]["destination_state"] = "East"
    history = (
        make_carrier_history("Swift", 4, 40)
        + make_carrier_history("Slow", 36, 40)
        + make_carrier_history("New", 2, 4)
    )
    offers = [(1, "Swift", 1), (1, "Swift", 1), (2, "Swift", 1), (3, "Swift", -1)]
    offers += [(4, "Swift", None), (5, "New", 9), (6, None, 9), (7, "Slow", 9)]
    data_dir = write_tables(
        tmp_path,
        shipments_raw=open_shipments * 2 + history,
        score_log=[
            score(score_id, *risk) for score_id, risk in enumerate(risks.items())
        ],
        tariffs=make_rows(
            "tariffs", ("North", "South", 1000, 100), ("North", "East", 0, 100)
        ),
        spare_capacity=make_rows(
            "spare_capacity",
            *((n, name, "North", "South", slots) for n, name, slots in offers),
        ),
    )
    plan_df = reroute_capacity_plan(spark, data_dir)
    assert collect_by_key(
        plan_df, "shipment_id", "new_carrier", "cost_if_kept", "planned_cost"
    ) == {
        "worst": ("Swift", pytest.approx(950), pytest.approx(280)),
        "unscored": ("Swift", pytest.approx(820), pytest.approx(280)),
        "next": (None, 750, 750),
        "east": (None, None, None),
    }


def test_empty_input_returns_empty_plan(spark, empty_dir):
    assert reroute_capacity_plan(spark, empty_dir).isEmpty()
