"""Test helpers for inspecting results, query plans and output files."""

from dataclasses import replace
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame

from duewatch.sources.warehouse import Warehouse


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect rows into a dict mapping a unique key to one value, or to a tuple of several."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse as a new application would, with none of its tables in the catalog."""
    return replace(warehouse, schema_prefix=f"test_{uuid4().hex[:12]}")


def to_local_path(location: str) -> Path:
    """Convert a test warehouse location to a local path."""
    return Path(location.removeprefix("file:"))


def list_data_files(location: str) -> dict[str, int]:
    """Map each data file under ``location`` to its modification time."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in to_local_path(location).rglob("part-*")
    }
