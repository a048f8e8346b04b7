"""Model run log, with one row per trained and evaluated model."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    isnull,
    now,
    struct,
    to_json,
    when,
)

from duewatch.operators.latest import latest_per_key
from duewatch.sources import tables
from duewatch.sources.literals import create_literal_df
from duewatch.sources.warehouse import Warehouse

_SCHEMA = (
    "run_id string, run_name string, train_rows bigint, test_rows bigint, roc_auc double, "
    "params map<string, string>, model_path string"
)


class ModelRun(NamedTuple):
    """Metrics, parameters and artifact path logged for one model."""

    run_name: str
    train_rows: int
    test_rows: int
    roc_auc: float | None
    params: Mapping[str, object]
    model_path: str | None = None


def log_runs(warehouse: Warehouse, run_id: str, runs: Sequence[ModelRun]) -> DataFrame:
    """Append the runs under one run_id, and return their rows from the log."""
    rows = [
        (
            run_id,
            *run._replace(
                params={name: str(value) for name, value in run.params.items()}
            ),
        )
        for run in runs
    ]
    runs_df = create_literal_df(warehouse.spark, _SCHEMA, rows).withColumn(
        "logged_at", now()
    )
    return warehouse.append(tables.MODEL_RUNS, runs_df).filter(col("run_id") == run_id)


def compare_runs(run_log: DataFrame, baseline: str) -> DataFrame:
    """Return each model's latest run with its ROC AUC gain over the baseline, best first.

    Runs whose train/test split or row counts differ from the baseline's get a null gain and sort
    last.
    """
    latest_df = latest_per_key(run_log, ["run_name"], ["logged_at", "run_id"])
    split = col("params")["split"].alias("split")
    split_signature = struct(split, "train_rows", "test_rows")
    baseline_df = latest_df.filter(col("run_name") == baseline)
    is_comparable = split_signature == baseline_df.select(split_signature).scalar()
    gain = when(is_comparable, col("roc_auc") - baseline_df.select("roc_auc").scalar())
    return latest_df.select(
        "run_name",
        split,
        "train_rows",
        "roc_auc",
        gain.alias("gain_over_baseline"),
        to_json("params").alias("params"),
    ).orderBy(isnull("gain_over_baseline"), desc_nulls_last("roc_auc"), "run_name")
