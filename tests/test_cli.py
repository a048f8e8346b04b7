"""Test the CLI in-process using the shared test SparkSession."""

import inspect

import pyarrow.parquet as pq
import pytest

from duewatch.cli import JOB_OPTIONS, build_parser, main
from duewatch.jobs import JOBS
from duewatch.sources.tables import SHIPMENTS
from tests.compare import assert_same_rows, expected_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job_with_description():
    help_text = " ".join(build_parser().format_help().split())
    for name, job in JOBS.items():
        assert f"{name} {inspect.getdoc(job).split()[0]}" in help_text


def test_every_job_parameter_has_cli_option():
    parameters = {
        name for job in JOBS.values() for name in inspect.signature(job).parameters
    }
    assert parameters - {"spark", "data_dir", "warehouse"} == set(JOB_OPTIONS)


def test_compact_merges_change_batches_into_base_table(warehouse, odd_dir):
    warehouse_args = [
        "--warehouse",
        warehouse.root,
        "--schema-prefix",
        warehouse.schema_prefix,
    ]
    main(["bronze_upsert", "--data", odd_dir, "--batches", "4", *warehouse_args])
    main(["compact", *warehouse_args])
    assert warehouse.batches(SHIPMENTS.changes) == []
    merged_df = warehouse.read(SHIPMENTS).drop("last_updated_at")
    assert_same_rows(merged_df, expected_rows(odd_dir, "bronze_upsert"))


def test_sql_command_reads_output_of_parameterized_job(warehouse, odd_dir, capsys):
    warehouse_args = [
        "--warehouse",
        warehouse.root,
        "--schema-prefix",
        warehouse.schema_prefix,
    ]
    table = f"{warehouse.schema_prefix}_silver.computed_carrier_reliability"
    for cutoff, expected in (("1960-01-01", "|false|"), ("2024-01-01", "|true |")):
        main(
            [
                "carrier_reliability_from_history",
                "--data",
                odd_dir,
                "--cutoff",
                cutoff,
                *warehouse_args,
            ]
        )
        main(["sql", f"SELECT count(*) > 0 AS found FROM {table}", *warehouse_args])
        assert expected in capsys.readouterr().out
