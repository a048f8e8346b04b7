"""Behavioural tests for the models: holdout performance and absence of data leakage."""

from datetime import date, timedelta
from functools import partial
from hashlib import md5
from math import floor

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, format_string, lit, pmod, when

from duewatch.crosscheck import load_crosscheck_sql
from duewatch.functions.splits import in_random_training_set, cv_fold, in_training_set
from duewatch.models.classifiers import (
    Classifier,
    SingleClassError,
    feature_importances,
    fit_baseline,
    fit_forest,
    load_classifier,
)
from duewatch.models.examples import sample_examples
from duewatch.models.run_log import ModelRun, compare_runs, log_runs
from duewatch.models.saved import ModelFolder
from duewatch.operators.forest import load_forest
from duewatch.plans.training import train
from duewatch.plans.training.forecast import delivery_date_forecast
from duewatch.plans.training.holdout import (
    forest_feature_importance,
    forest_holdout_decisions,
    logistic_baseline_scores,
    logistic_coefficients,
)
from duewatch.plans.training.split import random_train_test_split, split_examples
from duewatch.plans.training.validation import (
    backtest,
    forest_depth_tuning,
    out_of_fold_scores,
    quarterly_backtest,
    score_out_of_fold,
    tune_depth,
)
from duewatch.session import run_concurrently
from duewatch.settings import FEATURES, ForestSettings
from duewatch.sources import tables
from duewatch.sources.warehouse import Warehouse
from tests.brute_force import (
    log_loss,
    logistic_probabilities,
    fit_logistic_mle,
    pairwise_auc,
)
from tests.compare import run_sql
from tests.helpers import collect_by_key, to_local_path

SMALL_FOREST = ForestSettings(trees=5, max_depth=3, features_per_split="all")


@pytest.fixture(scope="module")
def examples(medium_dir):
    """Usable shipments with their train/test assignment and dates, from the cross-check SQL."""
    sql = f"""
        SELECT * FROM ({load_crosscheck_sql("train_test_split")})
        JOIN (SELECT * EXCLUDE (is_late) FROM ({load_crosscheck_sql("distinct_shipments")}))
        USING (shipment_id)"""
    return run_sql(medium_dir, sql).to_pandas().set_index("shipment_id").sort_index()


@pytest.fixture(scope="module")
def sides(examples):
    """The feature matrix and labels for each split, keyed by split name."""
    groups = examples.groupby("split")
    return {
        name: (np.stack(group.features), group.is_late.to_numpy())
        for name, group in groups
    }


@pytest.fixture(scope="module")
def trained(spark, medium_dir):
    """A warehouse populated by one run of the training job, and that job's result."""
    warehouse = Warehouse.scratch(spark)
    return warehouse, train.model_training(spark, medium_dir, warehouse)


@pytest.fixture
def planted(spark):
    """Synthetic gold rows with order dates across 2024, late exactly when traffic exceeds 0.6."""
    traffic = (col("id") * 37 % 100) / 100
    order_date = date_add(lit(date(2024, 1, 1)), (col("id") % 366).cast("int"))
    features = {name: lit(1.0) for name in FEATURES}
    features |= {
        "avg_traffic_index": traffic,
        "distance_km": pmod(F.hash("id"), lit(2000)),
    }
    return spark.range(0, 1098, 1, 4).select(
        format_string("S%d", "id").alias("shipment_id"),
        *(value.alias(name) for name, value in features.items()),
        (traffic > 0.6).cast("int").alias("is_late"),
        order_date.alias("order_date"),
        date_add(order_date, 5).alias("actual_delivery_date"),
    )


def with_labels_flipped(gold_df, condition):
    label = col("is_late")
    return gold_df.withColumn("is_late", when(condition, 1 - label).otherwise(label))


def to_indexed_pandas(df):
    return df.toArrow().to_pandas().set_index("shipment_id").sort_index()


def test_training_evaluates_both_models_on_holdout_set(trained, sides):
    runs = collect_by_key(trained[1], "run_name", "train_rows", "test_rows", "roc_auc")
    split_sizes = (len(sides["train"][1]), len(sides["test"][1]))
    mle_scores = logistic_probabilities(
        sides["test"][0], fit_logistic_mle(*sides["train"])
    )
    expected_auc = pytest.approx(pairwise_auc(mle_scores, sides["test"][1]), abs=1e-4)

    assert set(runs) == {train.BASELINE_RUN, train.FOREST_RUN}
    assert runs[train.BASELINE_RUN] == (*split_sizes, expected_auc)
    assert runs[train.FOREST_RUN][:2] == split_sizes
    assert runs[train.FOREST_RUN][2] >= 0.72


def test_saved_models_reproduce_logged_auc(trained):
    warehouse, _ = trained
    logged_runs = collect_by_key(
        warehouse.read(tables.MODEL_RUNS), "run_name", "model_path", "roc_auc"
    )
    _, test_df = split_examples(warehouse.read(tables.TRAINING_SET))
    baseline_path, baseline_auc = logged_runs[train.BASELINE_RUN]
    forest_path, forest_auc = logged_runs[train.FOREST_RUN]

    for model, auc in (
        (Classifier(LogisticRegressionModel.load(baseline_path)), baseline_auc),
        (load_classifier(forest_path), forest_auc),
        (load_classifier(ModelFolder.of(warehouse).serving_forest), forest_auc),
    ):
        scored_pdf = to_indexed_pandas(model.score(test_df))
        assert pairwise_auc(
            scored_pdf.delay_risk_score, scored_pdf.is_late
        ) == pytest.approx(auc)


def test_training_writes_feature_importances_and_comparable_runs(
    spark, trained, empty_dir
):
    warehouse, runs_df = trained
    importances = [
        row.importance for row in warehouse.read(tables.FEATURE_IMPORTANCE).collect()
    ]
    assert importances == sorted(importances, reverse=True)
    assert (len(importances), sum(importances)) == (8, pytest.approx(1))

    auc_by_run = collect_by_key(runs_df, "run_name", "roc_auc")
    best, baseline = train.model_comparison(spark, empty_dir, warehouse).collect()
    assert (
        best.gain_over_baseline
        == auc_by_run[train.FOREST_RUN] - auc_by_run[train.BASELINE_RUN]
    )
    assert baseline.gain_over_baseline == 0
    assert '"numTrees":"100"' in best.params


def test_exported_node_table_reproduces_forest_scores(spark, trained, empty_dir):
    warehouse, _ = trained
    nodes_df = train.forest_node_export(spark, empty_dir, warehouse)
    trained_forest = load_classifier(ModelFolder.of(warehouse).serving_forest)
    _, test_df = split_examples(warehouse.read(tables.TRAINING_SET))

    assert nodes_df.count() == trained_forest.model.totalNumNodes
    depth_by_node = collect_by_key(nodes_df, "node_id", "depth")
    for node, children in collect_by_key(
        nodes_df.dropna(), "node_id", "left_id", "right_id"
    ).items():
        assert {depth_by_node[child] for child in children} == {depth_by_node[node] + 1}
    expected = to_indexed_pandas(trained_forest.score(test_df)).delay_risk_score
    actual = to_indexed_pandas(load_forest(nodes_df).score(test_df)).delay_risk_score
    assert np.allclose(actual, expected, 0, 1e-12)


def test_importances_and_open_shipment_scores_are_stable_across_seeds(
    spark, medium_dir, trained
):
    warehouse, _ = trained
    gold_df = warehouse.read(tables.TRAINING_SET)
    reseeded_forest = fit_forest(split_examples(gold_df)[0], ForestSettings(seed=7))
    importances = collect_by_key(
        forest_feature_importance(spark, medium_dir), "feature", "importance"
    )
    reseeded_importances = collect_by_key(
        feature_importances(spark, reseeded_forest), "feature", "importance"
    )
    assert importances == pytest.approx(reseeded_importances, abs=0.05)

    decisions_df = train.open_shipment_scoring(spark, medium_dir)
    expected_df = reseeded_forest.score(
        gold_df.join(decisions_df, "shipment_id", "left_semi").distinct()
    )
    score_diff = (
        to_indexed_pandas(decisions_df).delay_risk_score
        - to_indexed_pandas(expected_df).delay_risk_score
    )
    assert 0 < np.mean(abs(score_diff.to_numpy())) <= 0.04


def test_sampling_is_independent_of_partitioning(planted):
    sample_pdf = to_indexed_pandas(sample_examples(planted, 300, 1098))
    assert 250 < len(sample_pdf) < 350
    assert sample_pdf.equals(
        to_indexed_pandas(sample_examples(planted.repartition(7), 300, 1098))
    )
    assert to_indexed_pandas(sample_examples(planted, 1098, 1098)).equals(
        to_indexed_pandas(planted)
    )


def test_validation_jobs_meet_auc_thresholds_on_expected_rows(
    spark, medium_dir, examples
):
    jobs = (forest_depth_tuning, out_of_fold_scores, quarterly_backtest)
    tuning_df, oof_scores, backtest_df = run_concurrently(
        spark, (partial(job, spark, medium_dir) for job in jobs)
    )

    results_by_depth = collect_by_key(
        tuning_df, "max_depth", "mean_roc_auc", "is_best", "train_rows"
    )
    best_auc = max(auc for auc, *_ in results_by_depth.values())
    assert set(results_by_depth) == {4, 8, 10}
    for auc, is_best, row_count in results_by_depth.values():
        assert (auc >= 0.70, is_best, row_count) == (
            True,
            auc == best_auc,
            sum(examples.split == "train"),
        )

    oof_scores = to_indexed_pandas(oof_scores)
    assert oof_scores.is_late.equals(examples.is_late)
    assert list(oof_scores.fold) == [
        int(md5(key.encode()).hexdigest()[:8], 16) % 5 for key in oof_scores.index
    ]
    assert pairwise_auc(oof_scores.delay_risk_score, oof_scores.is_late) >= 0.72

    assert backtest_df.count() == 4
    for start, train_rows, test_rows, _, auc in backtest_df.collect():
        end = (start + timedelta(95)).replace(day=1)
        train_mask = (examples.order_date < start) & (
            examples.actual_delivery_date < start
        )
        test_mask = (examples.order_date >= start) & (examples.order_date < end)
        assert (train_rows, test_rows, auc >= 0.68) == (
            sum(train_mask),
            sum(test_mask),
            True,
        )


def test_only_runs_evaluated_on_same_rows_are_compared(warehouse):
    runs = [
        ModelRun("base", 80, 20, 0.5, {"split": "standing"}),
        ModelRun("alike", 80, 20, 0.75, {"split": "standing"}),
        ModelRun("tuned", 80, 20, 0.9, {"split": "3 folds of training rows"}),
        ModelRun("older", 40, 10, 0.8, {"split": "standing"}),
    ]
    comparison = compare_runs(log_runs(warehouse, "monday", runs), "base").collect()
    assert [(row.run_name, row.gain_over_baseline) for row in comparison] == [
        ("alike", 0.25),
        ("base", 0),
        ("tuned", None),
        ("older", None),
    ]


def test_logistic_regression_reaches_minimum_log_loss(spark, medium_dir, sides):
    results_by_term = collect_by_key(
        logistic_coefficients(spark, medium_dir), "term", "coefficient", "log_loss"
    )
    coefficients = np.array(
        [results_by_term[name][0] for name in ("intercept", *FEATURES)]
    )
    loss = log_loss(*sides["train"], coefficients)
    assert loss - log_loss(*sides["train"], fit_logistic_mle(*sides["train"])) < 1e-7
    assert [reported for _, reported in results_by_term.values()] == [
        pytest.approx(loss, abs=1e-10)
    ] * 9


def test_baseline_scores_match_maximum_likelihood_fit(
    spark, medium_dir, examples, sides
):
    scored_pdf = to_indexed_pandas(logistic_baseline_scores(spark, medium_dir))
    assert scored_pdf.is_late.equals(examples[examples.split == "test"].is_late)
    mle_scores = logistic_probabilities(
        sides["test"][0], fit_logistic_mle(*sides["train"])
    )
    assert np.allclose(scored_pdf.delay_risk_score, mle_scores, 0, 0.001)


def test_holdout_decisions_rank_shipments_by_risk(spark, medium_dir, examples):
    decisions_pdf = to_indexed_pandas(forest_holdout_decisions(spark, medium_dir))
    assert decisions_pdf.is_late.equals(examples[examples.split == "test"].is_late)
    assert pairwise_auc(decisions_pdf.delay_risk_score, decisions_pdf.is_late) >= 0.72
    delay_rates = decisions_pdf.groupby("risk_category").is_late.mean()
    assert delay_rates["Low"] < delay_rates["Medium"] < delay_rates["High"]


def test_importances_are_ranked_and_sum_to_one_on_edge_case_data(spark, odd_dir):
    ranked = (
        forest_feature_importance(spark, odd_dir).orderBy("importance_rank").collect()
    )
    assert sorted(row.feature for row in ranked) == sorted(FEATURES)
    assert [row.importance_rank for row in ranked] == list(range(1, 9))
    assert ranked == sorted(ranked, key=lambda row: -row.importance)
    assert sum(row.importance for row in ranked) == pytest.approx(1)


def test_forecast_outperforms_mean_delay_baseline(spark, medium_dir, examples):
    valid_pdf = examples[examples.actual_delivery_date >= examples.order_date]
    test_pdf = valid_pdf[valid_pdf.split == "test"]
    forecast_pdf = to_indexed_pandas(delivery_date_forecast(spark, medium_dir))

    def rmse(prediction):
        return np.sqrt(np.mean((prediction - test_pdf.delay) ** 2))

    assert forecast_pdf.delay_days.equals(test_pdf.delay)
    mean_delay = valid_pdf[valid_pdf.split == "train"].delay.mean()
    assert rmse(forecast_pdf.predicted_delay_days) <= 0.98 * rmse(mean_delay)
    assert list(forecast_pdf.predicted_delivery_date) == [
        due_date + timedelta(floor(days + 0.5))
        for due_date, days in zip(
            test_pdf.expected_delivery_date, forecast_pdf.predicted_delay_days
        )
    ]


def test_random_split_is_unbiased_reproducible_and_seed_dependent(
    spark, set_conf, medium_dir, examples
):
    split_pdf = to_indexed_pandas(random_train_test_split(spark, medium_dir))
    assert split_pdf.is_late.equals(examples.is_late)
    reseeded_pdf = to_indexed_pandas(
        random_train_test_split(spark, medium_dir, seed=43)
    )
    for mask in (
        split_pdf.is_late >= 0,
        split_pdf.is_late == 1,
        reseeded_pdf.split == "test",
    ):
        subset = split_pdf[mask]
        assert abs(sum(subset.split == "train") - 0.8 * len(subset)) <= 2 * np.sqrt(
            len(subset)
        )
    set_conf("spark.sql.shuffle.partitions", 3)
    assert to_indexed_pandas(random_train_test_split(spark, medium_dir)).equals(
        split_pdf
    )


def test_training_uses_and_logs_seeded_random_split(warehouse, planted):
    warehouse.overwrite(tables.TRAINING_SET, planted)
    train.train_models(warehouse, ModelFolder.of(warehouse), SMALL_FOREST, split_seed=7)
    train_count = planted.where(in_random_training_set(7)).count()
    assert train_count != planted.where(in_training_set()).count()
    logged_runs = warehouse.read(tables.MODEL_RUNS).collect()
    assert [(run.train_rows, run.params["split"]) for run in logged_runs] == [
        (train_count, "random, seed 7")
    ] * 2


def test_single_class_training_saves_and_logs_nothing(warehouse, planted):
    warehouse.overwrite(tables.TRAINING_SET, planted.where("is_late = 0"))
    with pytest.raises(SingleClassError):
        train.train_models(warehouse, ModelFolder.of(warehouse))
    assert not warehouse.exists(tables.MODEL_RUNS)
    assert not warehouse.exists(tables.FOREST_NODES)
    assert not to_local_path(ModelFolder.of(warehouse).root).exists()


def test_both_models_learn_synthetic_signal(spark, planted):
    train_df, test_df = split_examples(planted)
    forest = fit_forest(train_df, SMALL_FOREST)
    assert fit_baseline(train_df).roc_auc(test_df) > 0.9
    assert forest.roc_auc(test_df) > 0.9
    importances = collect_by_key(
        feature_importances(spark, forest), "feature", "importance", "importance_rank"
    )
    assert importances["avg_traffic_index"][1] == 1
    assert importances["weather_severity_score"] == (0.0, 8)


def test_models_can_score_after_session_uses_observation(planted):
    planted.observe(Observation(), count("*")).collect()
    for model in (fit_baseline(planted), fit_forest(planted, SMALL_FOREST)):
        assert len(model.score(planted).collect()) == planted.count()


@pytest.mark.parametrize("fit", [fit_baseline, fit_forest])
@pytest.mark.parametrize("kept", ["is_late = 0", "is_late = 1", "false"])
def test_fit_without_both_classes_raises_clear_error(planted, fit, kept):
    with pytest.raises(SingleClassError, match="late and on-time"):
        fit(planted.where(kept))


def test_holdout_labels_do_not_leak_into_forest(planted):
    def fit_and_score(gold_df):
        train_df, test_df = split_examples(gold_df)
        return to_indexed_pandas(
            fit_forest(train_df, SMALL_FOREST).score(test_df)
        ).delay_risk_score

    assert fit_and_score(planted).equals(
        fit_and_score(with_labels_flipped(planted, ~in_training_set()))
    )


def test_labels_do_not_leak_into_scores_of_same_fold(planted):
    original_pdf = to_indexed_pandas(score_out_of_fold(planted, 3, SMALL_FOREST))
    flipped_gold_df = with_labels_flipped(planted, cv_fold(3) == 0)
    rescored_pdf = to_indexed_pandas(
        score_out_of_fold(flipped_gold_df, 3, SMALL_FOREST)
    )
    in_fold = original_pdf.fold == 0

    assert original_pdf.index.is_unique and len(original_pdf) == planted.count()
    assert pairwise_auc(original_pdf.delay_risk_score, original_pdf.is_late) > 0.9
    assert original_pdf[in_fold].delay_risk_score.equals(
        rescored_pdf[in_fold].delay_risk_score
    )
    assert not original_pdf[~in_fold].delay_risk_score.equals(
        rescored_pdf[~in_fold].delay_risk_score
    )


def test_tuning_selects_best_depth_and_logs_all_candidates(warehouse, planted):
    in_traffic_range = col("avg_traffic_index").between(0.3, 0.6).cast("int")
    gold_df = planted.withColumn("is_late", in_traffic_range)
    tuning_df = tune_depth(warehouse, gold_df, depths=[3, 1], settings=SMALL_FOREST)

    train_count = gold_df.where(in_training_set()).count()
    actual = collect_by_key(tuning_df, "max_depth", "train_rows", "is_best")
    assert actual == {1: (train_count, False), 3: (train_count, True)}
    logged_runs = warehouse.read(tables.MODEL_RUNS).collect()
    auc_by_depth = collect_by_key(tuning_df, "max_depth", "mean_roc_auc")
    assert {
        int(run.params["maxDepth"]): run.roc_auc for run in logged_runs
    } == auc_by_depth


def test_tuning_prefers_shallower_forest_on_tie(warehouse, planted):
    gold_df = planted.withColumn("is_weekend", col("is_late"))
    tuning_df = tune_depth(
        warehouse, gold_df, depths=[2, 1], folds=2, settings=SMALL_FOREST
    )
    assert collect_by_key(tuning_df, "max_depth", "mean_roc_auc", "is_best") == {
        1: (1, True),
        2: (1, False),
    }


def test_backtest_trains_only_on_deliveries_before_quarter_start(planted):
    quarters = backtest(planted, 2024, SMALL_FOREST).orderBy("quarter_start").collect()
    assert [row.quarter_start.month for row in quarters] == [1, 4, 7, 10]
    assert [row.test_rows for row in quarters] == [
        3 * days for days in (91, 91, 92, 92)
    ]
    assert [row.train_rows for row in quarters] == [
        0,
        *(3 * (days - 5) for days in (91, 182, 274)),
    ]
    assert quarters[0].roc_auc is None and all(
        row.roc_auc > 0.9 for row in quarters[1:]
    )
    late_count = sum(row.actual_delay_rate * row.test_rows for row in quarters)
    assert late_count == pytest.approx(planted.where("is_late = 1").count())


def test_backtest_of_year_without_orders_returns_null_metrics_per_quarter(planted):
    quarters = backtest(planted, 2026, SMALL_FOREST).drop("quarter_start").collect()
    assert [tuple(row) for row in quarters] == [(1098, 0, None, None)] * 4


def test_every_scorable_open_shipment_gets_one_decision(spark, warehouse, odd_dir):
    train.open_shipment_scoring(spark, odd_dir, warehouse)
    decisions_pdf = to_indexed_pandas(warehouse.read(tables.OPEN_DECISIONS))
    sql = f"""
        SELECT shipment_id FROM ({load_crosscheck_sql("distinct_shipments")})
        SEMI JOIN ({load_crosscheck_sql("delivery_risk_decisions")}) USING (shipment_id)
        WHERE is_open"""
    assert list(decisions_pdf.index) == sorted(
        run_sql(odd_dir, sql)["shipment_id"].to_pylist()
    )
    assert decisions_pdf.delay_risk_score.between(0, 1).all()
    assert not to_local_path(ModelFolder.of(warehouse).serving_forest).exists()


def test_reloaded_model_with_mismatched_scores_is_rejected(
    planted, tmp_path, monkeypatch
):
    mismatched_forest = fit_forest(
        with_labels_flipped(planted, lit(True)), SMALL_FOREST
    )
    monkeypatch.setattr(
        train, "load_saved_forest", lambda spark, path: mismatched_forest
    )
    forest = fit_forest(planted, SMALL_FOREST)
    with pytest.raises(train.ModelMismatchError):
        train.score_with_reloaded_model(planted, forest, f"{tmp_path}/model")
