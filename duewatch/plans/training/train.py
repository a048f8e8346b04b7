"""Train the serving models and save them for the decision jobs to load."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from duewatch.functions.shipment import is_open
from duewatch.models.classifiers import (
    BASELINE_PARAMS,
    Classifier,
    feature_importances,
    fit_baseline,
    fit_forest,
    forest_params,
)
from duewatch.models.examples import materialize_examples
from duewatch.models.run_log import ModelRun, compare_runs, log_runs
from duewatch.models.saved import ModelFolder, read_forest_nodes, load_saved_forest
from duewatch.plans.in_service import InputResolver
from duewatch.plans.layers.decisions import (
    DECISION_COLUMNS,
    is_scorable,
    with_decisions,
)
from duewatch.plans.layers.gold import (
    GOLD_COLUMNS,
    gold_from_inputs,
    get_or_build_training_table,
)
from duewatch.plans.training.split import split_examples
from duewatch.session import run_concurrently
from duewatch.settings import FOREST, LABEL, SCORE, ForestSettings
from duewatch.sources import storage, tables
from duewatch.sources.inputs import Inputs
from duewatch.sources.scratch import materialize
from duewatch.sources.warehouse import Warehouse

# The names under which the two models appear in the run log.
BASELINE_RUN = "Logistic_Regression_Baseline"
FOREST_RUN = "Random_Forest_Final_Model"


class ModelMismatchError(RuntimeError):
    """Raised when the model loaded from the serving path differs from the one just saved."""


def train_models(
    warehouse: Warehouse,
    model_folder: ModelFolder,
    settings: ForestSettings = FOREST,
    split_seed: int | None = None,
) -> DataFrame:
    """Fit both models on the Gold table, evaluate them on the test set, and save and log them.

    The forest's importances are written to the feature_importance table. The forest is deployed
    last, by overwriting forest_nodes, so a failed run leaves the previous model serving.
    """
    spark, run_id = warehouse.spark, uuid4().hex
    train, test = split_examples(warehouse.read(tables.TRAINING_SET), split_seed)
    row_counts = run_concurrently(spark, [train.count, test.count])
    split_name = "standing" if split_seed is None else f"random, seed {split_seed}"

    def evaluate(name: str, model: Classifier, params: dict[str, object]) -> ModelRun:
        path = model_folder.of_run(run_id, name)
        return ModelRun(
            name, *row_counts, model.roc_auc(test), params | {"split": split_name}, path
        )

    def train_baseline() -> ModelRun:
        model = fit_baseline(train)
        model.save(model_folder.of_run(run_id, BASELINE_RUN))
        return evaluate(BASELINE_RUN, model, BASELINE_PARAMS)

    forest_path = model_folder.of_run(run_id, FOREST_RUN)
    baseline_run, forest = run_concurrently(
        spark,
        [
            train_baseline,
            lambda: fit_forest(train, settings).saved_and_loaded(spark, forest_path),
        ],
    )
    params = forest_params(settings) | {"fingerprint": forest.in_bulk.fingerprint}
    logged_runs, _ = run_concurrently(
        spark,
        [
            lambda: log_runs(
                warehouse, run_id, [baseline_run, evaluate(FOREST_RUN, forest, params)]
            ),
            lambda: warehouse.overwrite(
                tables.FEATURE_IMPORTANCE, feature_importances(spark, forest)
            ),
        ],
    )
    forest.save(model_folder.serving_forest)
    warehouse.overwrite(tables.FOREST_NODES, read_forest_nodes(spark, forest_path))
    return logged_runs.select("run_name", "train_rows", "test_rows", "roc_auc")


def score_with_reloaded_model(
    rows: DataFrame, forest: Classifier, path: str
) -> DataFrame:
    """Save and reload the forest, then compute decisions, raising if the reloaded scores differ."""
    forest.save(path)
    expected = forest.score(rows).withColumnRenamed(SCORE, "_fitted_score")
    decisions = materialize(
        with_decisions(expected, load_saved_forest(rows.sparkSession, path))
    )
    if not decisions.filter(F.abs(col(SCORE) - col("_fitted_score")) > 1e-12).isEmpty():
        raise ModelMismatchError(
            f"the model at {path} scores unlike the one that was saved"
        )
    return decisions.drop("_fitted_score")


def model_training(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model_dir: str | None = None,
    split_seed: int | None = None,
) -> DataFrame:
    """Train both models on the Gold table, compare them on held-out shipments, log and save."""
    warehouse = warehouse or Warehouse.scratch(spark)
    get_or_build_training_table(warehouse, Inputs(spark, data_dir))
    return train_models(
        warehouse, ModelFolder.of(warehouse, model_dir), split_seed=split_seed
    )


def model_comparison(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare each model's latest run with the baseline, training first if no runs are logged."""
    warehouse = warehouse or Warehouse.scratch(spark)
    if not warehouse.exists(tables.MODEL_RUNS):
        model_training(spark, data_dir, warehouse)
    return compare_runs(warehouse.read(tables.MODEL_RUNS), BASELINE_RUN)


def forest_node_export(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the serving forest as a node table, first deploying it from ``model_dir`` if given."""
    warehouse = warehouse or Warehouse.scratch(spark)
    if not model_dir and warehouse.exists(tables.FOREST_NODES):
        return warehouse.read(tables.FOREST_NODES)
    path = ModelFolder.of(warehouse, model_dir).serving_forest
    if not storage.exists(spark, path):
        model_training(spark, data_dir, warehouse, model_dir)
        return warehouse.read(tables.FOREST_NODES)
    return warehouse.overwrite(tables.FOREST_NODES, read_forest_nodes(spark, path))


def open_shipment_scoring(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on all completed shipments and score the open shipments with the saved model."""
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = InputResolver(spark, data_dir, warehouse)
    gold = gold_from_inputs(inputs, keep=[is_open().alias("is_open")])
    forest = fit_forest(materialize_examples(gold.select(*GOLD_COLUMNS)))
    open_shipments = gold.filter(col("is_open") & is_scorable()).distinct()
    path = ModelFolder.of(warehouse, model_dir).open_shipments_forest
    decisions = score_with_reloaded_model(open_shipments, forest, path)
    return warehouse.overwrite(
        tables.OPEN_DECISIONS, decisions.select(*DECISION_COLUMNS).drop(LABEL)
    )
