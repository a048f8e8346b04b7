"""Test that forest training uses all examples, follows the standard algorithm and caches little per row."""

from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, lit, pmod

from duewatch.models import classifiers, growing
from duewatch.models.classifiers import ClassCounts, Classifier, fit_forest
from duewatch.models.examples import with_feature_vector
from duewatch.settings import FEATURES, LABEL, SCORE, ForestSettings

ROWS = 20_000
SHALLOW = ForestSettings(trees=6, max_depth=3, features_per_split="all")


@pytest.fixture(scope="module")
def examples(spark):
    """Build examples with 20 values per feature; the first and last features raise the delay probability."""
    features = [pmod(F.hash("id", lit(name)), lit(20)).alias(name) for name in FEATURES]
    is_late = pmod(F.hash("id"), lit(58)) < features[0] + 2 * features[-1]
    shipment_id = format_string("S%d", "id").alias("shipment_id")
    return spark.range(0, ROWS, 1, 4).select(
        shipment_id, *features, is_late.cast("int").alias(LABEL)
    )


@pytest.fixture(scope="module")
def nodes(examples):
    return growing.grow_forest(examples, ROWS, SHALLOW)


def test_large_forest_fit_bounds_cached_bytes_per_row_and_unpersists(spark, examples):
    def get_cached_rdd_sizes():
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {info.id(): info.memSize() + info.diskSize() for info in storage_info}

    cached_before = get_cached_rdd_sizes()
    peak_bytes = 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(fit_forest, examples, ForestSettings(max_depth=2))
        while wait([future], timeout=0.02).not_done:
            peak_bytes = max(
                peak_bytes,
                sum(
                    size
                    for rdd_id, size in get_cached_rdd_sizes().items()
                    if rdd_id not in cached_before
                ),
            )
    assert future.result().model.getNumTrees == 100
    assert 0 < peak_bytes < 20 * ROWS
    assert get_cached_rdd_sizes().keys() <= cached_before.keys()


def test_forest_is_independent_of_partitioning_and_pass_count(
    examples, nodes, monkeypatch
):
    monkeypatch.setattr(growing, "MAX_COUNTS", 5_000)
    assert growing.grow_forest(examples.repartition(3), ROWS, SHALLOW).equals(nodes)


def test_bootstrap_counts_approximate_example_counts_at_each_node(examples, nodes):
    examples_pdf = examples.toPandas()
    assert nodes[nodes.number == 0].late.nunique() > 1
    for _, tree in nodes.groupby("tree"):
        examples_by_node = {0: examples_pdf}
        for node in tree.itertuples():
            node_pdf = examples_by_node.pop(node.number)
            for label, bootstrap_count in enumerate((node.on_time, node.late)):
                expected = sum(node_pdf[LABEL] == label)
                assert abs(bootstrap_count - expected) <= 5 * np.sqrt(expected)
            if node.left >= 0:
                left_mask = node_pdf[FEATURES[node.feature]] <= node.threshold
                examples_by_node |= {
                    node.left: node_pdf[left_mask],
                    node.right: node_pdf[~left_mask],
                }
        assert not examples_by_node


def test_scores_and_feature_importances_match_spark_ml(examples):
    custom_forest = fit_forest(examples, replace(SHALLOW, trees=30))
    params = {"numTrees": 30, "maxDepth": 3, "featureSubsetStrategy": "all", "seed": 1}
    spark_forest = Classifier(
        RandomForestClassifier(labelCol=LABEL, **params).fit(
            with_feature_vector(examples)
        )
    )
    actual, expected = (
        forest.score(examples).toPandas()[SCORE]
        for forest in (custom_forest, spark_forest)
    )
    assert np.mean(abs(actual - expected)) < 0.03
    importances = (
        forest.model.featureImportances.toArray()
        for forest in (custom_forest, spark_forest)
    )
    assert np.allclose(*importances, rtol=0, atol=0.02)


def test_large_input_is_downsampled_only_when_max_examples_is_set(
    examples, nodes, monkeypatch
):
    training_row_counts = []

    def fake_grow_forest(df, n_rows, settings):
        training_row_counts.append(df.count())
        return nodes

    monkeypatch.setattr(ClassCounts, "of", lambda df: ClassCounts(10**9, 10**8))
    monkeypatch.setattr(classifiers, "grow_forest", fake_grow_forest)
    fit_forest(examples, SHALLOW)
    fit_forest(examples, replace(SHALLOW, max_examples=10**8))
    assert training_row_counts == [ROWS, pytest.approx(ROWS / 10, rel=0.1)]
