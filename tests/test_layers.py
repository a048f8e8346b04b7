"""Test the Silver, Gold and decision rules on boundary values and edge cases."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from duewatch.functions.risk import decision_columns
from duewatch.models.examples import usable_rows, with_feature_vector
from duewatch.operators.skew import DuplicateKeyError
from duewatch.plans.dashboards.panels import (
    get_most_delayed_category,
    get_riskiest_shipments,
)
from duewatch.plans.layers.decisions import (
    summarize_category_outcomes,
    decision_validation,
    is_scorable,
    build_review_list,
)
from duewatch.plans.layers.gold import (
    TableValidationError,
    gold_ml_dataset,
    training_rows,
)
from duewatch.plans.layers.silver import Lookups, enrich, silver_enrichment
from duewatch.plans.quality.layers import layer_reconciliation
from duewatch.settings import LOOKUP_DEFAULTS
from duewatch.sources import tables
from duewatch.sources.literals import create_literal_df
from tests.compare import assert_same_rows, expected_rows
from tests.helpers import collect_by_key
from tests.made_up import (
    INF,
    NAN,
    make_arrow_table,
    make_df,
    make_rows,
    make_shipment,
    write_tables,
)

LOOKUP_ROWS = {
    "weather_risk": make_rows(
        "weather_risk", ("Alder", 0.9, "Storm"), ("Cedar", NAN, None)
    ),
    "traffic_risk": make_rows(
        "traffic_risk", ("Alder", "Birch", 7.0), ("Cedar", "Birch", None)
    ),
    "carrier_reliability": make_rows(
        "carrier_reliability", ("Swift", 0.1, 2.0), ("Slow", NAN, None)
    ),
}


@pytest.fixture(scope="module")
def enriched(spark):
    lookups = Lookups.checked(
        spark, lambda name: make_df(spark, name, LOOKUP_ROWS[name])
    )
    return lambda *rows: enrich(make_df(spark, "shipments_raw", rows), lookups)


def decisions(spark, *rows):
    schema = "shipment_id string, delay_risk_score double, is_late int"
    return create_literal_df(spark, schema, rows).withColumns(decision_columns())


def test_is_late_only_when_delivered_after_expected_date(enriched):
    silver_df = enriched(
        make_shipment("after", actual_delivery_date=date(2024, 3, 8)),
        make_shipment("on"),
        make_shipment("before", actual_delivery_date=date(2024, 3, 6)),
        make_shipment("open", actual_delivery_date=None),
        make_shipment("unpromised", expected_delivery_date=None),
    )
    expected = {
        "after": True,
        "on": False,
        "before": False,
        "open": None,
        "unpromised": None,
    }
    assert collect_by_key(silver_df, "shipment_id", "is_late") == expected


def test_weekend_flag_uses_expected_date_and_peak_season_uses_order_date(enriched):
    dates = {
        "a": (date(2024, 9, 30), date(2024, 3, 8)),
        "b": (date(2024, 10, 1), date(2024, 3, 9)),
        "c": (date(2024, 12, 31), date(2024, 3, 11)),
        "d": (date(2025, 1, 1), date(2024, 3, 10)),
        "e": (None, None),
    }
    rows = (
        make_shipment(key, order_date=ordered, expected_delivery_date=due)
        for key, (ordered, due) in dates.items()
    )
    flags = collect_by_key(
        enriched(*rows), "shipment_id", "is_peak_season", "is_weekend"
    )
    assert flags == {
        "a": (0, 0),
        "b": (1, 1),
        "c": (1, 0),
        "d": (0, 1),
        "e": (None, None),
    }


def test_defaults_fill_unmatched_null_and_nan_but_not_out_of_range_values(enriched):
    gold_df = training_rows(
        enriched(
            make_shipment("matched"),
            make_shipment("blank", origin_city="Cedar", carrier="Slow"),
            make_shipment(
                "reversed",
                origin_city="Birch",
                destination_city="Alder",
                carrier="swift",
            ),
            make_shipment("keyless", origin_city=None, carrier=None),
        )
    )
    actual = collect_by_key(gold_df, "shipment_id", *LOOKUP_DEFAULTS)
    assert actual.pop("matched") == (7.0, 0.9, 0.1, 2.0)
    assert list(actual.values()) == [(0.5, 0.3, 0.2, 1.0)] * 3


def test_scoring_requires_all_features_and_training_also_requires_label_and_finite_values(
    enriched,
):
    gold_df = training_rows(
        enriched(
            make_shipment("sound"),
            make_shipment("sound"),
            make_shipment("open", actual_delivery_date=None),
            make_shipment("endless", shipment_weight_kg=INF),
            make_shipment("no distance", distance_km=None),
            make_shipment("no weight", shipment_weight_kg=NAN),
            make_shipment("no order", order_date=None),
        )
    )

    def collect_ids(df):
        return sorted(row.shipment_id for row in df.collect())

    assert collect_ids(gold_df.filter(is_scorable())) == [
        "endless",
        "open",
        "sound",
        "sound",
    ]
    assert collect_ids(with_feature_vector(gold_df)) == collect_ids(
        gold_df.filter(is_scorable())
    )
    assert collect_ids(usable_rows(gold_df)) == ["sound"]


def test_category_lower_bounds_are_inclusive_and_missing_score_is_high_risk(spark):
    scores = (0.0, 0.2999, 0.3, 0.6999, 0.7, 1.0, None, NAN)
    decisions_df = decisions(
        spark, *((str(n), value, None) for n, value in enumerate(scores))
    )
    assert list(
        collect_by_key(
            decisions_df, "shipment_id", "risk_category", "recommended_action"
        ).values()
    ) == (
        [("Low", "No action required")] * 2
        + [("Medium", "Monitor shipment closely")] * 2
        + [("High", "Reroute shipment / Alert operations")] * 4
    )


def test_top_n_lists_break_ties_by_id(spark):
    ids = [f"S{number:02}" for number in range(30)]
    tied_df = decisions(spark, *((key, 0.9, 1) for key in reversed(ids)))
    noisy_df = decisions(
        spark, *((key, 0.9 + n * 1e-13, 1) for n, key in enumerate(ids))
    )
    assert [
        row.shipment_id for row in get_riskiest_shipments(tied_df).collect()
    ] == ids[:15]
    assert [row.shipment_id for row in build_review_list(noisy_df).collect()] == ids[
        :20
    ]


def test_most_delayed_category_breaks_ties_by_severity(spark):
    decisions_df = decisions(spark, ("a", 0.1, 1), ("b", 0.5, 1), ("c", 0.9, None))
    assert [
        tuple(row) for row in get_most_delayed_category(decisions_df).collect()
    ] == [("Medium", 1.0)]


def test_delay_rate_rounds_half_up_to_three_decimals(spark):
    decisions_df = decisions(
        spark, *((str(n), 0.1, int(n < 9)) for n in range(2000)), ("x", 0.9, None)
    )
    actual = collect_by_key(
        summarize_category_outcomes(decisions_df),
        "risk_category",
        "actual_delay_rate",
        "shipments",
    )
    assert actual == {"Low": (0.005, 2000), "High": (None, 1)}


def test_duplicate_lookup_key_is_reported_and_no_table_is_overwritten(
    spark, warehouse, tmp_path
):
    valid_dir = write_tables(
        tmp_path / "sound", shipments_raw=[make_shipment()], **LOOKUP_ROWS
    )
    silver_enrichment(spark, valid_dir, warehouse)
    duplicate_key_rows = make_rows(
        "traffic_risk", ("Alder", "Birch", 0.3), ("Alder", "Birch", 0.4)
    )
    invalid_dir = write_tables(
        tmp_path / "faulty", **LOOKUP_ROWS | {"traffic_risk": duplicate_key_rows}
    )

    with pytest.raises(DuplicateKeyError, match="traffic_risk .*'Alder'.*'Birch'"):
        silver_enrichment(spark, invalid_dir, warehouse)

    assert warehouse.read(tables.SHIPMENT_FEATURES).count() == 1
    for table in (tables.WEATHER, tables.TRAFFIC, tables.CARRIERS):
        assert_same_rows(
            warehouse.read(table), make_arrow_table(table.name, LOOKUP_ROWS[table.name])
        )


def test_gold_is_built_from_persisted_silver_table(
    spark, warehouse, odd_dir, empty_dir
):
    silver_enrichment(spark, odd_dir, warehouse)
    gold_df = gold_ml_dataset(spark, empty_dir, warehouse)
    assert_same_rows(gold_df, expected_rows(odd_dir, "gold_ml_dataset"))


def test_gold_validation_fails_when_defaults_are_not_applied(
    spark, warehouse, odd_dir, monkeypatch
):
    monkeypatch.setattr(
        "duewatch.plans.layers.gold.training_rows", lambda silver_df: silver_df
    )
    with pytest.raises(TableValidationError):
        gold_ml_dataset(spark, odd_dir, warehouse)


def test_decision_validation_writes_review_list(spark, warehouse, odd_dir):
    decision_validation(spark, odd_dir, warehouse)
    expected = expected_rows(odd_dir, "top_high_risk_shipments")
    assert_same_rows(warehouse.read(tables.REVIEW_LIST), expected)


def test_reconciliation_detects_missing_gold_rows(
    spark, warehouse, tmp_path, odd_tables
):
    late_shipment = make_shipment("S2", actual_delivery_date=date(2024, 3, 9))
    data_dir = write_tables(
        tmp_path, **odd_tables | {"shipments_raw": [make_shipment("S1"), late_shipment]}
    )

    def get_failed_checks():
        failures_df = layer_reconciliation(spark, data_dir, warehouse).filter(
            "NOT passed"
        )
        return collect_by_key(failures_df, "check_name", "observed", "expected")

    assert get_failed_checks() == {}
    on_time_df = warehouse.read(tables.SHIPMENT_FEATURES).filter(~col("is_late"))
    warehouse.overwrite(tables.TRAINING_SET, training_rows(on_time_df))
    assert get_failed_checks() == {
        "gold_rows": (1, 2),
        "gold_late_rows": (0, 1),
        "decision_rows": (2, 1),
    }
