"""Helpers for comparing a job's output with its reference SQL query."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from duewatch.crosscheck import load_crosscheck_sql
from duewatch.sources.inputs import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def expected_rows(data_dir: str, query_name: str) -> pa.Table:
    """Run the named cross-check query over the input tables in ``data_dir``."""
    return run_sql(data_dir, load_crosscheck_sql(query_name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for doubles."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_match(found, wanted), f"{found} is not {wanted}"


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (
            field.name,
            field.type.value_type if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[list[str], list[str]]:
        doubles = [f"{value:.6e}" for value in row if isinstance(value, float)]
        return [
            "" if isinstance(value, float) else repr(value) for value in row
        ], doubles

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, tuple | list) and isinstance(wanted, tuple | list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
