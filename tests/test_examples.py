"""Test deduplication and the storage and shuffle cost of training examples and their scores."""

from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, pmod, udf

from duewatch.models import growing
from duewatch.operators.repeats import deduplicate_rows
from duewatch.operators.skew import BROADCAST_BYTES_CONF, Lookup
from duewatch.plans.layers.silver import LOOKUP_KEYS
from duewatch.plans.training import holdout
from duewatch.plans.training.validation import score_out_of_fold
from duewatch.settings import FEATURES, LABEL, ForestSettings
from duewatch.sources.scratch import get_scratch_dir
from tests.helpers import to_local_path

ROWS = 100_000


@pytest.fixture(scope="module")
def gold(spark):
    features = [
        (pmod(F.hash("id", lit(name)), lit(20)) / 7).alias(name) for name in FEATURES
    ]
    shipment_id = format_string("S%d", "id").alias("shipment_id")
    label = (features[0] > 1).cast("int").alias(LABEL)
    return spark.range(0, ROWS, 1, 8).select(shipment_id, *features, label)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_deduplicate_drops_only_exact_duplicates(spark, set_conf, broadcast_bytes):
    set_conf(BROADCAST_BYTES_CONF, broadcast_bytes)
    rows = [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("b", None),
        (None, 1),
        (None, 1),
        (None, None),
    ]
    actual = deduplicate_rows(
        spark.createDataFrame(rows, "k string, v int"), ["k"]
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(set(rows), key=str)


def test_out_of_fold_scoring_bounds_scratch_bytes_per_row(spark, gold):
    scratch_dir = to_local_path(get_scratch_dir(spark))
    existing_files = set(scratch_dir.rglob("part-*"))
    scored_df = score_out_of_fold(gold, 2, ForestSettings(trees=2, max_depth=1))
    assert scored_df.count() == ROWS
    assert (
        sum(
            path.stat().st_size
            for path in set(scratch_dir.rglob("part-*")) - existing_files
        )
        < 20 * ROWS
    )


def test_split_search_uses_few_partitions_regardless_of_input_partitioning(
    gold, monkeypatch
):
    partition_counts = []
    original_best_splits = growing._best_splits

    def spy_best_splits(blocks, level):
        partition_counts.append(blocks.rdd.getNumPartitions())
        return original_best_splits(blocks, level)

    monkeypatch.setattr(growing, "_best_splits", spy_best_splits)
    growing.grow_forest(
        gold.repartition(40), 20_000_000, ForestSettings(trees=2, max_depth=1)
    )
    assert 0 < max(partition_counts) <= 10


def test_deduplicate_shuffles_few_rows_when_duplicate_keys_exceed_broadcast_limit(
    gold, set_conf, monkeypatch
):
    shuffled_counts = []
    original_distinct = type(gold).distinct

    def spy_distinct(df):
        shuffled_counts.append(df.count())
        return original_distinct(df)

    monkeypatch.setattr(type(gold), "distinct", spy_distinct)
    set_conf(BROADCAST_BYTES_CONF, 2**14)
    duplicates_df = gold.filter(col("shipment_id").endswith("07"))
    assert deduplicate_rows(gold.union(duplicates_df), ["shipment_id"]).count() == ROWS
    assert 2 * duplicates_df.count() <= sum(shuffled_counts) < ROWS / 20


def test_deduplicate_is_exact_when_key_filter_is_saturated(gold, set_conf):
    set_conf(BROADCAST_BYTES_CONF, 2**12)
    duplicates_df = gold.filter(col("shipment_id").endswith("7"))
    deduplicated_df = deduplicate_rows(gold.union(duplicates_df), ["shipment_id"])
    assert deduplicated_df.count() == deduplicated_df.distinct().count() == ROWS


def test_holdout_decisions_evaluate_each_lookup_once_per_shipment(
    spark, odd_dir, odd_tables, monkeypatch
):
    lookup_count = spark.sparkContext.accumulator(0)
    original_attach_to = Lookup.attach_to

    @udf("boolean")
    def count_row(shipment_id):
        lookup_count.add(1)
        return True

    def spy_attach_to(lookup, facts):
        return original_attach_to(
            lookup, facts.filter(count_row.asNondeterministic()("shipment_id"))
        )

    fit_small_forest = partial(
        holdout.fit_forest_to_score, settings=ForestSettings(trees=2, max_depth=1)
    )
    monkeypatch.setattr(holdout, "fit_forest_to_score", fit_small_forest)
    monkeypatch.setattr(Lookup, "attach_to", spy_attach_to)
    assert holdout.forest_holdout_decisions(spark, odd_dir).collect()
    assert lookup_count.value == len(LOOKUP_KEYS) * len(odd_tables["shipments_raw"])
