"""Centralized resolution of the shipments, lookup tables and forest model that a job reads."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from duewatch.plans.layers.bronze import read_bronze
from duewatch.sources import tables
from duewatch.sources.inputs import SCHEMAS, Inputs
from duewatch.sources.warehouse import Warehouse

_WAREHOUSE_OVERRIDES = {
    table.name: table
    for table in (tables.WEATHER, tables.TRAFFIC, tables.CARRIERS, tables.FOREST_NODES)
}


@dataclass(frozen=True)
class InputResolver(Inputs):
    """Input reader that prefers warehouse tables and falls back to the supplied inputs.

    Bronze overrides the export, the lookups used to build Silver override the supplied ones,
    and the most recently trained forest overrides the supplied forest_nodes.
    """

    warehouse: Warehouse | None = None

    def read(self, table: str) -> DataFrame:
        override = self._written(table) if self.warehouse else None
        return (
            super().read(table)
            if override is None
            else override.select(*SCHEMAS[table])
        )

    def _written(self, table: str) -> DataFrame | None:
        if table == "shipments_raw":
            return read_bronze(self.warehouse)
        if table in _WAREHOUSE_OVERRIDES and self.warehouse.exists(
            _WAREHOUSE_OVERRIDES[table]
        ):
            return self.warehouse.read(_WAREHOUSE_OVERRIDES[table])
        return None
