"""Tests for worklists, rerouting and time-based features, using hand-verifiable data."""

from datetime import date
from itertools import product

import pytest

from duewatch.plans.features.lookups import (
    TooManyCitiesError,
    build_carrier_lookup,
    generate_all_routes,
)
from duewatch.plans.features.over_time import compute_rolling_route_delays
from duewatch.plans.operations.actions import (
    Tariff,
    suggest_carriers,
    build_min_cost_plan,
    reroute_cost_plan,
)
from duewatch.plans.operations.carriers import compute_overdue_backlog
from duewatch.sources.literals import create_literal_df
from tests.compare import expected_rows
from tests.helpers import collect_by_key
from tests.made_up import LATE, NAN, make_df, score, make_shipment

OPEN = {"actual_delivery_date": None, "delivery_status": "Booked"}


def make_carrier_history(carrier: str, late_count: int, total_count: int) -> list[dict]:
    outcomes = [LATE] * late_count + [{}] * (total_count - late_count)
    return [
        make_shipment(f"{carrier}{n}", carrier=carrier) | outcome
        for n, outcome in enumerate(outcomes)
    ]


@pytest.fixture
def network(spark):
    """Three carriers on one lane, a fourth with insufficient history, and scored open shipments."""
    open_cases = {
        "slow": (0.9, {"carrier": "Slow"}),
        "swift": (0.9, {"carrier": "Swift"}),
        "far": (0.9, {"carrier": "Slow", "distance_km": 90_000}),
        "unscored": (NAN, {"carrier": None, "shipment_weight_kg": NAN}),
        "stateless": (0.9, {"carrier": "Slow", "origin_state": None}),
        "safe": (0.1, {"carrier": "Slow"}),
        "cancelled": (0.9, {"carrier": "Slow", "delivery_status": "Cancelled"}),
    }
    shipments = [
        make_shipment(key) | OPEN | overrides
        for key, (_, overrides) in open_cases.items()
    ]
    shipments += (
        make_carrier_history("Swift", 4, 40)
        + make_carrier_history("Steady", 10, 16)
        + make_carrier_history("Slow", 36, 40)
    )
    scores = [
        score(n, key, risk) for n, (key, (risk, _)) in enumerate(open_cases.items())
    ]
    shipments = make_df(
        spark, "shipments_raw", shipments + make_carrier_history("New", 0, 4)
    )
    return shipments, make_df(spark, "score_log", scores)


def test_suggests_best_alternative_carrier_with_sufficient_history(network):
    assert collect_by_key(
        suggest_carriers(*network), "shipment_id", "suggested_carrier"
    ) == {
        "slow": "Swift",
        "swift": "Steady",
        "far": "Swift",
        "unscored": "Swift",
        "stateless": None,
    }


def test_reroutes_when_avoided_delay_cost_exceeds_fee(network):
    plan_df = build_min_cost_plan(*network)
    assert collect_by_key(plan_df, "shipment_id", "reroute") == {
        "slow": True,
        "swift": False,
        "far": False,
        "unscored": True,
        "stateless": False,
    }
    slow_delay_rate = (36 + 5) / 50
    swift_delay_rate = (4 + 5) / 50
    odds = (
        9
        * (swift_delay_rate / (1 - swift_delay_rate))
        / (slow_delay_rate / (1 - slow_delay_rate))
    )
    costs = collect_by_key(plan_df, "shipment_id", "cost_if_kept", "cost_if_rerouted")[
        "slow"
    ]
    assert costs == pytest.approx((0.9 * 50, odds / (1 + odds) * 50 + 5 + 0.25 * 5))
    assert (
        build_min_cost_plan(*network, Tariff(reroute_fixed=1000))
        .filter("reroute")
        .isEmpty()
    )


def test_reroute_plan_has_minimum_total_cost(network):
    plan = (
        build_min_cost_plan(*network).filter("suggested_carrier IS NOT NULL").collect()
    )
    total_cost = sum(
        row.cost_if_rerouted if row.reroute else row.cost_if_kept for row in plan
    )
    cost_combinations = product(
        *((row.cost_if_kept, row.cost_if_rerouted) for row in plan)
    )
    assert total_cost == pytest.approx(min(map(sum, cost_combinations)))
    assert total_cost == pytest.approx(
        sum(row.cost_if_kept - row.expected_saving for row in plan)
    )


def test_reroute_plan_covers_all_at_risk_open_shipments_on_edge_case_data(
    spark, odd_dir
):
    shipments = expected_rows(odd_dir, "distinct_shipments").to_pylist()
    at_risk_ids = expected_rows(odd_dir, "shipments_needing_action")[
        "shipment_id"
    ].to_pylist()
    plan_df = reroute_cost_plan(spark, odd_dir)
    plan = collect_by_key(plan_df, "shipment_id", "cost_if_kept", "expected_saving")
    assert set(plan) == {
        row["shipment_id"] for row in shipments if row["is_open"]
    } & set(at_risk_ids)
    assert all(
        0 <= saving <= cost_if_kept < 1000 for cost_if_kept, saving in plan.values()
    )


def test_carrier_lookup_excludes_deliveries_on_or_after_cutoff(spark):
    delivery_days = {"a": 7, "b": 10, "c": 11, "d": 30}
    rows = [
        make_shipment(key, actual_delivery_date=date(2024, 3, day))
        for key, day in delivery_days.items()
    ]
    lookup_df = build_carrier_lookup(
        make_df(spark, "shipments_raw", rows), cutoff=date(2024, 3, 11)
    )
    assert [tuple(row) for row in lookup_df.collect()] == [("Swift", 2, 0.5, 3.0)]


@pytest.mark.parametrize("cities", ["", "a", "ab", "abcde"])
def test_generates_one_route_per_ordered_city_pair(spark, cities):
    routes = generate_all_routes(
        create_literal_df(spark, "city string", cities)
    ).collect()
    assert sorted(map(tuple, routes)) == [
        (a, b) for a in cities for b in cities if a != b
    ]


def test_route_generation_is_distributed_across_partitions(spark):
    cities_df = create_literal_df(
        spark, "city string", [(f"city {n}",) for n in range(40)]
    ).coalesce(1)
    partition_sizes = generate_all_routes(cities_df).rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 40 * 39
    assert max(partition_sizes) <= sum(partition_sizes) / 2


def test_route_generation_rejects_too_many_cities(spark):
    with pytest.raises(TooManyCitiesError):
        generate_all_routes(
            create_literal_df(spark, "city string", "abc"), max_cities=2
        )


def test_rolling_window_uses_calendar_days(spark):
    delivery_dates = (date(2024, 3, 7), date(2024, 4, 3), date(2024, 4, 4))
    rows = [make_shipment(str(day), actual_delivery_date=day) for day in delivery_dates]
    rolling_df = compute_rolling_route_delays(make_df(spark, "shipments_raw", rows))
    expected = dict(zip(delivery_dates, [(1, 0.0), (2, 0.5), (2, 1.0)]))
    assert (
        collect_by_key(rolling_df, "delivery_date", "deliveries_28d", "delay_rate_28d")
        == expected
    )


def test_shipment_is_overdue_from_day_after_due_date_through_delivery_date(spark):
    rows = [
        make_shipment("punctual"),
        make_shipment("a day late", actual_delivery_date=date(2024, 3, 8)),
        make_shipment("lost long ago", expected_delivery_date=date(2020, 1, 1)) | OPEN,
        make_shipment(
            "cancelled", actual_delivery_date=None, delivery_status="Cancelled"
        ),
    ]
    backlog = compute_overdue_backlog(
        make_df(spark, "shipments_raw", rows), date(2024, 3, 7), date(2024, 3, 9)
    )
    backlog = collect_by_key(
        backlog, "report_date", "overdue_shipments", "newly_overdue"
    )
    assert {report_date.day: counts for report_date, counts in backlog.items()} == {
        7: (1, 0),
        8: (2, 1),
        9: (1, 0),
    }
