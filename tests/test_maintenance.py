"""Tests that incremental updates match a full rebuild and leave unaffected data unchanged."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import trunc

from duewatch.plans.layers.gold import training_rows
from duewatch.plans.layers.silver import Lookups, enrich, silver_enrichment
from duewatch.plans.maintenance.change_feed import (
    split_by_arrival_time,
    bronze_upsert,
    gold_incremental_refresh,
    merge_updates,
    silver_month_backfill,
)
from duewatch.plans.maintenance.rescoring import weather_refresh_rescoring
from duewatch.plans.maintenance.status_history import build_status_periods
from duewatch.sources import tables
from duewatch.sources.inputs import SHIPMENT_COLUMNS, Inputs
from tests.compare import assert_same_rows, expected_rows
from tests.helpers import collect_by_key, list_data_files
from tests.made_up import NOON, delete, make_df, make_shipment, update


@pytest.fixture
def corrected_silver(spark, odd_dir):
    """The silver table, fully rebuilt from shipments with all updates applied."""
    merged_df = spark.createDataFrame(expected_rows(odd_dir, "bronze_upsert"))
    return enrich(
        merged_df.select(*SHIPMENT_COLUMNS), Lookups.of(Inputs(spark, odd_dir))
    )


def test_merge_is_order_independent_and_idempotent(
    spark, warehouse, odd_dir, odd_tables
):
    warehouse.overwrite(
        tables.SHIPMENTS, Inputs(spark, odd_dir).read("shipments_raw").distinct()
    )
    updates = odd_tables["shipment_updates"]
    shuffled = random.Random(3).sample(updates, len(updates))
    for batch_index in (2, 0, 1, 2):
        merge_updates(
            warehouse, make_df(spark, "shipment_updates", shuffled[batch_index::3])
        )
    merged_df = warehouse.read(tables.SHIPMENTS).drop("last_updated_at")
    assert_same_rows(merged_df, expected_rows(odd_dir, "bronze_upsert"))


def test_only_newer_update_restores_deleted_shipment(spark, warehouse):
    initial_df = make_df(
        spark,
        "shipments_raw",
        [make_shipment("gone"), make_shipment("back"), make_shipment("quiet")],
    )
    warehouse.overwrite(tables.SHIPMENTS, initial_df)
    for batch in (
        [delete(1, "gone", hour=5), delete(2, "back", hour=5)],
        [update(3, "gone", hour=4), update(4, "back", hour=5)],
    ):
        merge_updates(warehouse, make_df(spark, "shipment_updates", batch))
    last_update_ids = collect_by_key(
        warehouse.read(tables.SHIPMENTS), "shipment_id", "last_update_id"
    )
    assert last_update_ids == {"back": 4, "quiet": None}


@pytest.mark.parametrize("hours", [[0], [0, 11, 12, 13], range(0, 2000, 7)])
def test_arrival_batches_contain_each_update_exactly_once(spark, hours):
    updates_df = make_df(
        spark,
        "shipment_updates",
        [update(n, hour=hour) for n, hour in enumerate(hours)],
    )
    batches = split_by_arrival_time(updates_df, 3)
    assert len(batches) == 3
    update_ids = sorted(row.update_id for batch in batches for row in batch.collect())
    assert update_ids == list(range(len(hours)))


def test_silver_is_built_from_merged_bronze_table(
    spark, warehouse, odd_dir, corrected_silver
):
    bronze_upsert(spark, odd_dir, warehouse)
    assert len(warehouse.batches(tables.SHIPMENTS.changes)) > 1
    assert_same_rows(silver_enrichment(spark, odd_dir, warehouse), corrected_silver)


def test_incremental_gold_refresh_matches_full_rebuild(
    spark, warehouse, odd_dir, corrected_silver
):
    assert not gold_incremental_refresh(spark, odd_dir, warehouse).isEmpty()
    assert_same_rows(
        warehouse.read(tables.TRAINING_SET), training_rows(corrected_silver)
    )
    assert gold_incremental_refresh(spark, odd_dir, warehouse).isEmpty()
    assert_same_rows(
        warehouse.read(tables.TRAINING_SET), training_rows(corrected_silver)
    )


def test_backfill_overwrites_only_target_partition(
    spark, warehouse, odd_dir, corrected_silver
):
    def list_other_partition_files():
        files = list_data_files(warehouse.path(tables.SHIPMENT_FEATURES))
        return {
            name: mtime for name, mtime in files.items() if "=2023-12-01" not in name
        }

    in_month = trunc("order_date", "month").eqNullSafe(date(2023, 12, 1))
    other_months_df = silver_enrichment(spark, odd_dir, warehouse).filter(~in_month)
    expected = other_months_df.union(corrected_silver.filter(in_month)).toArrow()
    files_before = list_other_partition_files()
    for _ in range(2):
        silver_month_backfill(spark, odd_dir, warehouse, month=date(2023, 12, 15))
        assert_same_rows(
            warehouse.read(tables.SHIPMENT_FEATURES).drop("order_month"), expected
        )
        assert list_other_partition_files() == files_before


def test_rescoring_updates_open_decisions_and_preserves_all_rows(
    spark, warehouse, small_dir
):
    changed_df = weather_refresh_rescoring(spark, small_dir, warehouse)
    before_df = spark.createDataFrame(
        expected_rows(small_dir, "delivery_risk_decisions")
    )
    after_df = warehouse.read(tables.DECISIONS)

    assert not changed_df.isEmpty()
    assert_same_rows(after_df.select("shipment_id"), before_df.select("shipment_id"))
    assert_same_rows(
        after_df.filter("is_late IS NOT NULL"), before_df.filter("is_late IS NOT NULL")
    )
    stored_df = after_df.join(changed_df, "shipment_id", "left_semi").distinct()
    assert collect_by_key(
        stored_df, "shipment_id", "delay_risk_score", "risk_category"
    ) == collect_by_key(changed_df, "shipment_id", "new_score", "new_category")
    assert weather_refresh_rescoring(spark, small_dir, warehouse).isEmpty()


def test_delete_closes_period_and_null_is_a_valid_status(spark):
    updates = [
        update(5, hour=0, delivery_status="Booked"),
        update(1, hour=1, delivery_status="Booked"),
        update(1, hour=1, delivery_status="Booked"),
        update(2, hour=2, delivery_status=None),
        delete(3, hour=2),
        delete(4, hour=3),
        update(6, hour=4, delivery_status=None),
        update(7, hour=5, delivery_status=None),
    ]
    periods_df = build_status_periods(make_df(spark, "shipment_updates", updates))
    two_pm = NOON + timedelta(hours=2)
    four_pm = NOON + timedelta(hours=4)
    assert collect_by_key(
        periods_df, "period_no", "delivery_status", "valid_from", "valid_to", "updates"
    ) == {
        1: ("Booked", NOON, two_pm, 2),
        2: (None, two_pm, two_pm, 1),
        3: (None, four_pm, None, 2),
    }
