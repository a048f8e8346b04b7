"""Tests for end-to-end pipeline runs: task ordering, failure handling and restarts."""

from dataclasses import replace

import pytest

from duewatch.operators.skew import DuplicateKeyError
from duewatch.plans.layers.decisions import delivery_risk_decisions
from duewatch.plans.layers.runs import (
    Task,
    end_to_end_run,
    files_to_decisions,
    run_tasks,
    build_scoring_tasks,
)
from duewatch.sources import tables
from duewatch.sources.inputs import Inputs
from tests.compare import assert_same_rows, expected_rows
from tests.helpers import Stopped, list_data_files, to_local_path, reopen_warehouse
from tests.made_up import write_tables

TASKS = ["bronze", "silver", "gold", "decisions"]


def test_resumed_run_skips_completed_tasks(spark, warehouse, odd_dir):
    written_files = {}
    for name in TASKS:
        warehouse = reopen_warehouse(warehouse)
        tasks = build_scoring_tasks(Inputs(spark, odd_dir), warehouse)
        assert run_tasks(warehouse, tasks, "monday", stop_after=name) == [name]
        assert written_files.items() < list_data_files(warehouse.root).items()
        written_files = list_data_files(warehouse.root)

    decisions_df = files_to_decisions(spark, odd_dir, warehouse, run_id="monday")
    assert list_data_files(warehouse.root) == written_files
    assert_same_rows(
        decisions_df, expected_rows(odd_dir, "files_to_decisions_with_restart")
    )
    expected_rejected = expected_rows(odd_dir, "bronze_rejected_lines")
    assert_same_rows(warehouse.read(tables.QUARANTINE), expected_rejected)


def test_interrupted_task_is_rerun(spark, warehouse, odd_dir):
    tasks = build_scoring_tasks(Inputs(spark, odd_dir), warehouse)

    def crash_during_gold_write():
        # Simulate a truncated Parquet file left by a killed writer.
        table_dir = to_local_path(warehouse.path(tables.TRAINING_SET))
        table_dir.mkdir(parents=True)
        (table_dir / "part-0.parquet").write_bytes(b"PAR1")
        raise Stopped

    with pytest.raises(Stopped):
        run_tasks(
            warehouse,
            [*tasks[:2], replace(tasks[2], run=crash_during_gold_write), tasks[3]],
            "monday",
        )
    assert not warehouse.exists(tables.TRAINING_SET)
    assert run_tasks(warehouse, tasks, "monday") == ["gold", "decisions"]
    expected = expected_rows(odd_dir, "files_to_decisions_with_restart")
    assert_same_rows(warehouse.read(tables.DECISIONS), expected)


def test_run_does_not_reuse_tables_written_by_another_run(spark, warehouse):
    def make_task(name):
        table = tables.Table("silver", name)
        return Task(name, table, lambda: warehouse.overwrite(table, spark.range(1)))

    tasks = [make_task("first"), make_task("second")]
    assert run_tasks(warehouse, tasks, "monday") == ["first", "second"]
    assert run_tasks(warehouse, tasks, "tuesday", stop_after="first") == ["first"]
    assert run_tasks(warehouse, tasks, "tuesday") == ["second"]
    assert run_tasks(warehouse, tasks, "monday") == ["first", "second"]


def test_failed_task_blocks_downstream_tasks(spark, warehouse, tmp_path, odd_tables):
    duplicated_lookup = {"weather_risk": odd_tables["weather_risk"] * 2}
    with pytest.raises(DuplicateKeyError):
        end_to_end_run(
            spark, write_tables(tmp_path, **odd_tables | duplicated_lookup), warehouse
        )
    assert [table for table in tables.ALL_TABLES if warehouse.exists(table)] == [
        tables.SHIPMENTS
    ]


def test_full_rerun_overwrites_tables_and_appends_to_model_run_log(
    spark, warehouse, odd_dir, tmp_path
):
    model_dir = str(tmp_path / "models")
    first_result = end_to_end_run(spark, odd_dir, warehouse, model_dir).toArrow()
    rerun_df = end_to_end_run(spark, odd_dir, warehouse, model_dir)

    assert_same_rows(rerun_df, first_result)
    scorable = expected_rows(odd_dir, "delivery_risk_decisions").select(
        ["shipment_id", "is_late"]
    )
    assert_same_rows(rerun_df.select("shipment_id", "is_late"), scorable)
    assert rerun_df.filter("NOT delay_risk_score BETWEEN 0 AND 1").isEmpty()
    assert_same_rows(
        warehouse.read(tables.TRAINING_SET), expected_rows(odd_dir, "gold_ml_dataset")
    )
    assert warehouse.read(tables.MODEL_RUNS).count() == 4
    assert warehouse.exists(tables.REVIEW_LIST)
    assert_same_rows(
        delivery_risk_decisions(spark, odd_dir, model_dir=model_dir), first_result
    )
