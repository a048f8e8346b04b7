"""Tests for the generic operators, against brute-force references and on skewed keys."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from duewatch.operators import tree_walk
from duewatch.operators.as_of import join_prior_aggregates
from duewatch.operators.auc import binned_auc, exact_auc
from duewatch.operators.effects import NotConvergedError, fit_ridge_effects
from duewatch.operators.forest import (
    FOREST_BYTES_CONF,
    BroadcastForest,
    JoinedForest,
    load_forest,
)
from duewatch.operators.latest import earliest_per_key, latest_per_key
from duewatch.operators.ordered import scan, sliced_scan
from duewatch.operators.paths import find_shortest_paths
from duewatch.operators.skew import (
    BROADCAST_BYTES_CONF,
    Lookup,
    split_by_hot_keys,
    ensure_parallelism,
)
from duewatch.plans.layers.decisions import compute_decisions, is_scorable
from duewatch.settings import FEATURES
from duewatch.sources.literals import create_literal_df
from tests.brute_force import (
    all_pairs_shortest_paths,
    pairwise_auc,
    score_with_contributions,
)
from tests.compare import assert_same_rows, expected_rows
from tests.helpers import collect_by_key, get_physical_plan
from tests.made_up import EdgeCaseTables, make_df

fast_hypothesis_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
keys = st.sampled_from(["a", "a", "b", None])
SCORED_SCHEMA = "delay_risk_score double, is_late int"


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def lopsided(spark):
    """3,000 skewed rows, in thirds: duplicates of one row, null keys, and uniform keys."""
    bucket = col("id") % 3
    key = when(bucket == 0, "hot").when(bucket == 1, (col("id") % 200).cast("string"))
    return spark.range(0, 3000, 1, 32).select(
        key.alias("k"), (col("id") * bucket).alias("x")
    )


def test_latest_and_earliest_per_key_preserve_whole_rows_including_nulls(spark):
    rows = [
        ("a", 1, 9, "first"),
        ("a", 2, 1, "x"),
        ("a", 2, 2, None),
        (None, 1, 1, "only"),
    ]
    rows = create_literal_df(spark, "k string, day int, serial int, v string", rows)
    order_cols = ["day", "serial"]
    assert collect_by_key(latest_per_key(rows, ["k"], order_cols), "k", "v") == {
        "a": None,
        None: "only",
    }
    assert collect_by_key(earliest_per_key(rows, ["k"], order_cols), "k", "v") == {
        "a": "first",
        None: "only",
    }


@pytest.mark.usefixtures("as_if_huge")
@fast_hypothesis_settings
@given(st.lists(st.tuples(keys, st.integers(-5, 5)), max_size=40))
def test_both_scans_compute_running_sums_lag_and_lead(spark, entries):
    rows = [(idx, key, value) for idx, (key, value) in enumerate(entries)]
    expected = {}
    for idx, key, value in rows:
        preceding = [v for other_idx, k, v in rows if k == key and other_idx < idx]
        following = [v for other_idx, k, v in rows if k == key and other_idx > idx]
        running_sum = sum(preceding) + value
        expected[idx] = (
            running_sum,
            running_sum + sum(following),
            [None, *preceding][-1],
            [*following, None][0],
        )

    df = create_literal_df(spark, "at int, k string, v int", rows)
    for scan_fn in (scan, sliced_scan):
        result_df = scan_fn(df, ["k"], ["at"], sums=["v"], neighbours=["v"])
        assert (
            collect_by_key(
                result_df, "at", "v_so_far", "v_total", "v_previous", "v_next"
            )
            == expected
        )


@pytest.mark.usefixtures("as_if_huge")
def test_sliced_scan_distributes_single_group_across_partitions(spark):
    df = spark.range(4000).select("id", lit("all").alias("k"), lit(1).alias("n"))
    numbered_df = sliced_scan(df, ["k"], ["id"], sums=["n"]).filter("n_so_far = id + 1")
    assert numbered_df.count() == 4000
    assert max_partition_fraction(numbered_df) < 0.5


def test_small_lookup_is_joined_without_shuffle(spark, set_conf, lopsided):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup = Lookup.derived(
        create_literal_df(spark, "k string, v int", [("hot", 1)]), ["k"]
    )
    assert "hashpartitioning" not in get_physical_plan(lookup.attach_to(lopsided))


def test_lookup_size_estimate_includes_string_length(spark, set_conf, lopsided):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(BROADCAST_BYTES_CONF, 1000)
    lookup = Lookup.checked(
        create_literal_df(spark, "k string", [("x" * 1000,)]), ["k"], "long"
    )
    assert "SortMergeJoin" in get_physical_plan(lookup.attach_to(lopsided))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_join_distributes_hot_keys_across_partitions(spark, lopsided, how):
    entries = [("hot", -1), (None, -2), *((str(n), n) for n in range(150))]
    lookup_df = create_literal_df(spark, "k string, v int", entries)
    joined_df = Lookup.derived(lookup_df, ["k"]).attach_to(lopsided, how)
    naive_join_df = lopsided.join(lookup_df, "k", how)
    assert_same_rows(joined_df, naive_join_df)
    assert (
        max_partition_fraction(joined_df)
        < 0.25
        < 1 / 3
        < max_partition_fraction(naive_join_df)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_split_isolates_hot_keys_including_null(lopsided):
    regular_df, hot_df = split_by_hot_keys(lopsided, ["k"])
    assert collect_by_key(hot_df.groupBy("k").count(), "k", "count") == {
        "hot": 1000,
        None: 1000,
    }
    assert regular_df.count() == 1000
    assert split_by_hot_keys(regular_df, ["k"])[1] is None


def test_only_inputs_with_few_partitions_are_repartitioned(spark):
    partitioned_df = spark.range(0, 100, 1, 50)
    assert ensure_parallelism(partitioned_df) is partitioned_df
    assert ensure_parallelism(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() > 1


@fast_hypothesis_settings
@given(
    *[st.lists(st.tuples(keys, st.sampled_from([1, 2, 3, 4, None])), max_size=15)] * 2
)
def test_point_in_time_join_uses_only_strictly_earlier_days(spark, facts, events):
    facts = [(idx, *fact) for idx, fact in enumerate(facts)]
    events = [(*event, 2**idx) for idx, event in enumerate(events)]
    joined_df = join_prior_aggregates(
        create_literal_df(spark, "at int, k string, day int", facts),
        create_literal_df(spark, "k string, day int, v bigint", events),
        "k",
        "day",
        F.sum,
    )
    assert collect_by_key(joined_df, "at", "v") == {
        idx: sum(v for k, d, v in events if k and k == key and d and day and d < day)
        or None
        for idx, key, day in facts
    }


@pytest.mark.usefixtures("as_if_huge")
@fast_hypothesis_settings
@given(
    st.lists(st.tuples(st.sampled_from([-0.0, 0.0, 0.3, 0.31, 1.0]), st.integers(0, 1)))
)
def test_exact_auc_matches_pairwise_auc(spark, rows):
    expected = pairwise_auc([row[0] for row in rows], [row[1] for row in rows])
    assert exact_auc(
        create_literal_df(spark, SCORED_SCHEMA, rows)
    ).first().roc_auc == pytest.approx(expected)


@pytest.mark.parametrize("width", [1.0, 1e-9, 50.0])
def test_binned_auc_is_within_tolerance_for_any_score_range(spark, width):
    rand = random.Random(2).random
    probabilities = [rand() for _ in range(3000)]
    rows = [(0.5001 + (p - 0.5) * width, int(rand() < p)) for p in probabilities]
    scored_df = create_literal_df(spark, SCORED_SCHEMA, rows)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="delay_risk_score", labelCol="is_late", numBins=0
    )
    expected_auc = evaluator.evaluate(scored_df)
    assert exact_auc(scored_df).first().roc_auc == pytest.approx(
        expected_auc, abs=1e-12
    )
    assert binned_auc(scored_df).first().roc_auc == pytest.approx(
        expected_auc, abs=0.001
    )


def test_shortest_paths_handle_many_hops_and_cycles(spark):
    edges = [(n, n + 1, 0.2) for n in range(12)] + [
        (0, 12, 9.0),
        (5, 2, 0.0),
        (20, 0, 1.0),
    ]
    paths_df = find_shortest_paths(
        create_literal_df(spark, "source int, target int, cost double", edges),
        create_literal_df(spark, "source int", [(0,), (4,), (12,), (99,)]),
    )
    expected = {
        pair: cost
        for pair, cost in all_pairs_shortest_paths(edges).items()
        if pair[0] in (0, 4)
    }
    assert {row[:2]: row.cost for row in paths_df.collect()} == pytest.approx(expected)
    assert expected[0, 12] == pytest.approx(2.4)


def test_fit_ridge_effects_raises_when_not_converged(spark):
    cells = [
        (level, level + offset, 50, 7.0 * level - offset)
        for level in range(6)
        for offset in (0, 1)
    ]
    cells = create_literal_df(
        spark, "level int, block int, rows bigint, total double", cells
    )
    with pytest.raises(NotConvergedError):
        fit_ridge_effects(cells, penalty=1.0, max_steps=1)


@pytest.fixture
def scorable(spark, odd_dir):
    gold_df = spark.createDataFrame(expected_rows(odd_dir, "gold_ml_dataset"))
    return gold_df.filter(is_scorable())


@pytest.mark.parametrize(
    ("limit", "kind"), [(2**20, BroadcastForest), (100, JoinedForest)]
)
def test_broadcast_and_joined_forests_handle_malformed_trees(
    spark, set_conf, odd_tables, scorable, limit, kind
):
    set_conf(FOREST_BYTES_CONF, limit)
    forest = load_forest(make_df(spark, "forest_nodes", odd_tables["forest_nodes"]))
    assert isinstance(forest, kind)

    rows = forest.explain(forest.score(scorable)).collect()
    assert len(rows) == scorable.count()
    for row, (score, contributions) in zip(
        rows, score_with_contributions(odd_tables["forest_nodes"], rows)
    ):
        assert row.delay_risk_score == pytest.approx(score, abs=1e-12)
        assert row.contributions == pytest.approx(contributions, abs=1e-12)
        assert forest.base_score + sum(row.contributions) == pytest.approx(
            score, abs=1e-12
        )


@pytest.mark.parametrize("depth", [0, 8, 11])
def test_tree_traversal_reaches_leaves_at_any_depth(spark, scorable, depth):
    nodes = EdgeCaseTables(seed=depth).forest(trees=9, max_depth=depth)
    rows = load_forest(make_df(spark, "forest_nodes", nodes)).score(scorable).collect()
    expected = [score for score, _ in score_with_contributions(nodes, rows)]
    assert [row.delay_risk_score for row in rows] == pytest.approx(expected, abs=1e-12)


def test_batch_exceeding_memory_limit_is_scored_in_chunks(
    spark, monkeypatch, odd_tables, scorable
):
    forest = load_forest(make_df(spark, "forest_nodes", odd_tables["forest_nodes"]))
    unchunked_scores = forest.score(scorable).toArrow()
    monkeypatch.setattr(tree_walk, "MAX_BITS", 200)
    assert_same_rows(forest.score(scorable), unchunked_scores)


def test_identical_features_get_identical_scores_at_any_batch_size(
    spark, set_conf, small_dir
):
    forest = load_forest(spark.read.parquet(f"{small_dir}/forest_nodes.parquet"))
    gold_df = spark.createDataFrame(expected_rows(small_dir, "usable_rows"))
    expected = collect_by_key(forest.score(gold_df), "shipment_id", "delay_risk_score")
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    relabelled_df = gold_df.select(
        "shipment_id", *FEATURES, (1 - col("is_late")).alias("is_late")
    )
    assert (
        collect_by_key(forest.score(relabelled_df), "shipment_id", "delay_risk_score")
        == expected
    )


def test_empty_forest_returns_null_risk_scores(spark, scorable):
    decisions_df = compute_decisions(
        scorable, load_forest(make_df(spark, "forest_nodes", []))
    )
    counts = decisions_df.groupBy("delay_risk_score", "risk_category").count().collect()
    assert [tuple(row) for row in counts] == [(None, "High", scorable.count())]
