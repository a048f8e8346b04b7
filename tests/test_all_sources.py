"""Test that the three Bronze sources are reconciled without recomputing the combined dataset."""

import pytest

from duewatch.plans.layers.bronze import read_bronze
from duewatch.plans.layers.gold import TableValidationError
from duewatch.plans.maintenance.all_sources import (
    all_sources_to_decisions,
    assert_reconciled,
)
from duewatch.sources import tables
from duewatch.sources.inputs import Inputs
from duewatch.sources.warehouse import Warehouse
from tests.helpers import get_physical_plan


def test_result_reuses_reconciled_bronze(spark, warehouse, odd_dir, monkeypatch):
    tables_built_from_sources = []
    original_overwrite = Warehouse.overwrite

    def spy_overwrite(self, table, df, *args):
        if tables.STREAMED_SHIPMENTS.name in get_physical_plan(df):
            tables_built_from_sources.append(table)
        return original_overwrite(self, table, df, *args)

    monkeypatch.setattr(Warehouse, "overwrite", spy_overwrite)
    all_sources_to_decisions(spark, odd_dir, warehouse)
    assert tables_built_from_sources == [tables.SHIPMENT_FEATURES]

    without_feed_df = read_bronze(warehouse).filter("source != 'feed'")
    with pytest.raises(TableValidationError, match="silver_rows.*sources"):
        assert_reconciled(warehouse, Inputs(spark, odd_dir), without_feed_df)
