"""End-to-end pipeline runs that can be interrupted at any point and resumed."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import dropwhile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from duewatch.models.saved import ModelFolder
from duewatch.plans.layers.bronze import (
    get_bronze_shipments,
    ingest_lines,
    load_shipments,
)
from duewatch.plans.layers.decisions import (
    build_decisions,
    load_serving_forest,
    validate_decisions,
)
from duewatch.plans.layers.gold import build_gold
from duewatch.plans.layers.silver import build_silver
from duewatch.plans.training.train import train_models
from duewatch.sources import storage, tables
from duewatch.sources.inputs import Inputs
from duewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Task:
    """A pipeline step and the table it overwrites."""

    name: str
    writes: tables.Table
    run: Callable[[], object]


def run_tasks(
    warehouse: Warehouse,
    tasks: Sequence[Task],
    run_id: str,
    stop_after: str | None = None,
) -> list[str]:
    """Run tasks in order from this run's first incomplete one and return the executed task names.

    Each task writes a completion marker for the run inside the table version it produced, so a
    task counts as incomplete if another run has replaced its table. An error aborts the run before
    any downstream task starts.
    """

    def get_marker_path(task: Task) -> str:
        return f"{warehouse.path(task.writes)}/_FINISHED_{run_id}"

    executed = []
    for task in dropwhile(
        lambda task: storage.exists(warehouse.spark, get_marker_path(task)), tasks
    ):
        log.info("Run %s: task %s", run_id, task.name)
        task.run()
        storage.touch(warehouse.spark, get_marker_path(task))
        executed.append(task.name)
        if task.name == stop_after:
            break
    return executed


def build_training_tasks(
    inputs: Inputs, warehouse: Warehouse, model_folder: ModelFolder
) -> list[Task]:
    """Build the training pipeline tasks, from loading the export to validating decisions."""

    def load() -> None:
        load_shipments(warehouse, inputs.read_verified("shipments_raw"))

    def validate() -> None:
        log.info("Validated decisions: %s", validate_decisions(warehouse).collect())

    return [
        Task("bronze", tables.SHIPMENTS, load),
        *_build_feature_tasks(inputs, warehouse),
        Task(
            "training",
            tables.FEATURE_IMPORTANCE,
            lambda: train_models(warehouse, model_folder),
        ),
        _build_decision_task(inputs, warehouse),
        Task("validation", tables.REVIEW_LIST, validate),
    ]


def build_scoring_tasks(inputs: Inputs, warehouse: Warehouse) -> list[Task]:
    """Build tasks that ingest raw lines and score them with the saved forest, without training."""

    def ingest() -> None:
        ingest_lines(warehouse, inputs.read_verified("shipment_lines"))

    return [
        Task("bronze", tables.SHIPMENTS, ingest),
        *_build_feature_tasks(inputs, warehouse),
        _build_decision_task(inputs, warehouse),
    ]


def _build_feature_tasks(inputs: Inputs, warehouse: Warehouse) -> list[Task]:
    def build_features() -> None:
        build_silver(warehouse, get_bronze_shipments(warehouse, inputs), inputs)

    return [
        Task("silver", tables.SHIPMENT_FEATURES, build_features),
        Task("gold", tables.TRAINING_SET, lambda: build_gold(warehouse)),
    ]


def _build_decision_task(inputs: Inputs, warehouse: Warehouse) -> Task:
    def score() -> None:
        build_decisions(warehouse, load_serving_forest(warehouse, inputs))

    return Task("decisions", tables.DECISIONS, score)


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load, enrich, train, score and validate. Pass a failed run's ``run_id`` to resume it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    model_folder = ModelFolder.of(warehouse, model_dir)
    tasks = build_training_tasks(Inputs(spark, data_dir), warehouse, model_folder)
    run_tasks(warehouse, tasks, run_id or uuid4().hex)
    return warehouse.read(tables.DECISIONS)


def files_to_decisions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the scoring pipeline on raw lines. Pass a failed run's ``run_id`` to resume it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    tasks = build_scoring_tasks(Inputs(spark, data_dir), warehouse)
    run_tasks(warehouse, tasks, run_id or uuid4().hex)
    return warehouse.read(tables.DECISIONS)


def files_to_decisions_with_restart(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    stop_after: str = "silver",
) -> DataFrame:
    """Simulate failure recovery by stopping the scoring pipeline midway and resuming it."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_id = uuid4().hex
    run_tasks(
        warehouse,
        build_scoring_tasks(Inputs(spark, data_dir), warehouse),
        run_id,
        stop_after,
    )
    return files_to_decisions(spark, data_dir, warehouse, run_id)
