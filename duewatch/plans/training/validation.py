"""Random forest validation: depth tuning, out-of-fold scoring and quarterly backtesting.

Each job materializes the examples once and shares them across fits, a few of which run in parallel.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from statistics import fmean
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, trunc

from duewatch.functions.risk import risk_category
from duewatch.functions.splits import cv_fold, in_training_set
from duewatch.models.classifiers import ClassCounts, fit_forest_to_score, forest_params
from duewatch.models.examples import materialize_examples
from duewatch.models.run_log import ModelRun, log_runs
from duewatch.plans.in_service import InputResolver
from duewatch.plans.layers.gold import gold_from_inputs
from duewatch.session import run_concurrently
from duewatch.settings import FOREST, LABEL, SCORE, ForestSettings
from duewatch.sources.literals import create_literal_df
from duewatch.sources.scratch import materialize_to_parquet
from duewatch.sources.warehouse import Warehouse

CANDIDATE_DEPTHS = (4, 8, 10)

# Each running fit caches its own sampled copy of the examples, so this limits memory usage.
MAX_PARALLEL_FITS = 3


def tune_depth(
    warehouse: Warehouse,
    gold_df: DataFrame,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    folds: int = 3,
    settings: ForestSettings = FOREST,
) -> DataFrame:
    """Cross-validate each depth on the training set only, and log a run per candidate.

    The best depth has the highest mean ROC AUC; ties go to the smaller depth.
    """
    examples_df = materialize_examples(
        gold_df.filter(in_training_set()).withColumn("fold", cv_fold(folds))
    )
    candidates = {depth: replace(settings, max_depth=depth) for depth in sorted(depths)}

    def evaluate_fold(depth: int, fold: int) -> float | None:
        is_held_out = col("fold") == fold
        forest = fit_forest_to_score(
            examples_df.filter(~is_held_out), candidates[depth]
        )
        return forest.roc_auc(examples_df.filter(is_held_out))

    trials = [(depth, fold) for depth in reversed(candidates) for fold in range(folds)]
    tasks = (partial(evaluate_fold, *trial) for trial in trials)
    auc_by_trial = dict(
        zip(trials, run_concurrently(warehouse.spark, tasks, MAX_PARALLEL_FITS))
    )

    def compute_mean_auc(depth: int) -> float | None:
        fold_aucs = [auc_by_trial[depth, fold] for fold in range(folds)]
        return None if None in fold_aucs else fmean(fold_aucs)

    mean_aucs = {depth: compute_mean_auc(depth) for depth in candidates}
    row_count = examples_df.count()
    split_sizes = (row_count - row_count // folds, row_count // folds)
    split_desc = f"{folds} folds of training rows"
    runs = [
        ModelRun(
            f"Forest_Depth_{depth}",
            *split_sizes,
            mean_aucs[depth],
            params | {"split": split_desc},
        )
        for depth, params in zip(candidates, map(forest_params, candidates.values()))
    ]
    log_runs(warehouse, uuid4().hex, runs)
    best_depth = max(mean_aucs, key=lambda depth: mean_aucs[depth] or 0.0)
    return create_literal_df(
        warehouse.spark,
        "max_depth int, train_rows bigint, mean_roc_auc double, is_best boolean",
        [
            (depth, row_count, mean_auc, depth == best_depth)
            for depth, mean_auc in mean_aucs.items()
        ],
    )


def score_out_of_fold(
    gold_df: DataFrame, folds: int = 5, settings: ForestSettings = FOREST
) -> DataFrame:
    """Score each fold with a forest trained on the remaining folds."""
    examples_df = materialize_examples(gold_df.withColumn("fold", cv_fold(folds)))

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        forest = fit_forest_to_score(examples_df.filter(~is_held_out), settings)
        scored_df = forest.score(examples_df.filter(is_held_out))
        # Materialize each fold, otherwise every task of the union would have to load all the models.
        return materialize_to_parquet(
            scored_df.select("shipment_id", "fold", SCORE, LABEL)
        )

    tasks = (partial(score_fold, fold) for fold in range(folds))
    scored_df = reduce(
        DataFrame.union,
        run_concurrently(gold_df.sparkSession, tasks, MAX_PARALLEL_FITS),
    )
    category = risk_category().alias("risk_category")
    return scored_df.select("shipment_id", "fold", SCORE, category, LABEL)


def backtest(
    gold_df: DataFrame, year: int, settings: ForestSettings = FOREST
) -> DataFrame:
    """For each quarter, train on the outcomes known at its start and evaluate on its orders.

    ``gold_df`` must also include order_date and actual_delivery_date.
    """
    examples_df = materialize_examples(gold_df)

    def evaluate_quarter(quarter_start: date) -> tuple:
        train_df = examples_df.filter(
            greatest("order_date", "actual_delivery_date") < quarter_start
        )
        test_df = examples_df.filter(trunc("order_date", "quarter") == quarter_start)
        train_counts = ClassCounts.of(train_df)
        test_counts = ClassCounts.of(test_df)
        can_evaluate = train_counts.has_both and test_counts.has_both
        return (
            quarter_start,
            train_counts.rows,
            test_counts.rows,
            test_counts.late / test_counts.rows if test_counts.rows else None,
            (
                fit_forest_to_score(train_df, settings).roc_auc(test_df)
                if can_evaluate
                else None
            ),
        )

    tasks = (partial(evaluate_quarter, date(year, month, 1)) for month in (1, 4, 7, 10))
    return create_literal_df(
        gold_df.sparkSession,
        "quarter_start date, train_rows bigint, test_rows bigint, actual_delay_rate double, "
        "roc_auc double",
        run_concurrently(gold_df.sparkSession, tasks, MAX_PARALLEL_FITS),
    )


def forest_depth_tuning(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Tune the forest's max depth by cross-validation, without using the holdout set."""
    inputs = InputResolver(spark, data_dir, warehouse)
    gold_df = gold_from_inputs(inputs)
    return tune_depth(warehouse or Warehouse.scratch(spark), gold_df)


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute out-of-fold scores for all labelled shipments."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return score_out_of_fold(gold_from_inputs(inputs))


def quarterly_backtest(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Backtest a year of quarterly retraining, training only on outcomes known at the time."""
    inputs = InputResolver(spark, data_dir, warehouse)
    gold_df = gold_from_inputs(inputs, keep=["order_date", "actual_delivery_date"])
    return backtest(gold_df, year)
