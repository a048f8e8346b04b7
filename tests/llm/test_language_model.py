"""The suffix tree model matches the brute-force reference and generalizes to held-out text."""

import random
from dataclasses import replace

import pytest

from duewatch.llm import gram_lookup, language_model
from duewatch.llm.language_model import SuffixTreeConfig, LanguageModel
from tests.helpers import collect_by_key, get_physical_plan
from tests.llm.brute_force import SuffixTree
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, assign_ids, generate_prose

SCORES = ("n_tokens", "n_known", "base_score", "score")

# Predicting the last word of the first two phrases requires a three-word context.
PHRASES = (
    "red fish in water",
    "blue fish in air",
    "The cat",
    "a dog",
    "and",
    "sleeps",
    "runs far",
)


def phrased(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join([*rng.choices(PHRASES, k=20), generate_prose(seed % 150, seed % 3)])


TRAINING = [*EDGE_CASE_TEXTS, *map(phrased, range(200))]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(documents(spark, assign_ids(TRAINING)))


def test_scores_match_brute_force(spark, model):
    reference = SuffixTree(TRAINING, SuffixTreeConfig())
    rows = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *map(phrased, range(190, 220)),
            generate_prose(1, 50_000),
            "fish red",
        ]
    )
    actual = collect_by_key(model.score(documents(spark, rows)), "doc_id", *SCORES)
    assert actual == {
        doc_id: pytest.approx(reference.score(text), rel=1e-7) for doc_id, text in rows
    }
    assert model.contexts.count() == len(reference.retained)


def test_contexts_below_head_threshold_are_retained_and_scored(spark):
    head_share = 0.02
    training_texts = [*TRAINING, *["seldom seen words"] * 8]
    reference = SuffixTree(training_texts, SuffixTreeConfig())
    assert ("seldom",) in reference.retained
    assert (
        reference.counts["seldom",]
        < head_share * reference.n_tokens
        < reference.counts["fish", "in"]
    )
    model = LanguageModel.fit(
        documents(spark, assign_ids(training_texts)), SuffixTreeConfig(3, head_share)
    )
    rows = assign_ids(
        [*EDGE_CASE_TEXTS, *training_texts[-20:], "a dog seldom runs far"]
    )
    actual = collect_by_key(model.score(documents(spark, rows)), "doc_id", *SCORES)
    assert actual == {
        doc_id: pytest.approx(reference.score(text), rel=1e-7) for doc_id, text in rows
    }


def test_uninformative_contexts_are_pruned_and_distributions_sum_to_one():
    reference = SuffixTree(TRAINING, SuffixTreeConfig())
    assert {("red", "fish", "in"), ("fish", "in"), ("the",)} <= reference.retained
    assert ("sleeps", "the") in reference.followers.keys() - reference.retained
    words = [*(ngram[0] for ngram in reference.counts if len(ngram) == 1), "unknown"]
    for context in [(), *reference.retained]:
        assert sum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1)


def test_held_out_text_outscores_unigram_baseline_and_shuffled_text(spark, model):
    text = " ".join(map(phrased, range(1000, 1010)))
    shuffled = " ".join(random.Random(1).sample(text.split(), len(text.split())))
    scores = collect_by_key(
        model.score(documents(spark, [(1, text), (2, shuffled)])), "doc_id", *SCORES[2:]
    )
    assert scores[1][0] == pytest.approx(scores[2][0])
    assert scores[2][1] < scores[1][0] < 1.5 * scores[1][1]


def test_rows_with_null_or_duplicate_ids_are_scored_independently(spark, model):
    rows = [(None, "a dog"), (1, "a dog"), (1, "a dog"), (1, None)]
    actual = model.score(documents(spark, rows)).orderBy("doc_id", "n_tokens").collect()
    assert [(row.doc_id, row.n_tokens) for row in actual] == [
        (None, 3),
        (1, 1),
        (1, 3),
        (1, 3),
    ]
    assert actual[0].score == actual[2].score == actual[3].score


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    scores_df = LanguageModel.fit(documents(spark, [])).score(
        documents(spark, [(1, "a dog")])
    )
    assert collect_by_key(scores_df, "doc_id", *SCORES) == {1: (3, 0, 0, 0)}


def test_ngram_counts_are_aggregated_across_partitions_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_PER_BUCKET", 30)
    reference = SuffixTree(TRAINING, SuffixTreeConfig())
    rows = assign_ids(TRAINING)
    model = LanguageModel.fit(documents(spark, rows).repartition(5))
    actual = collect_by_key(model.score(documents(spark, rows)), "doc_id", *SCORES)
    assert actual == {
        doc_id: pytest.approx(reference.score(text), rel=1e-7) for doc_id, text in rows
    }


def test_rare_word_and_ngram_lookups_are_materialized_before_scores_are_read(
    spark, model
):
    assert "explode" not in get_physical_plan(
        model.score(documents(spark, [(1, "a seldom seen dog")]))
    )


def test_rare_ngram_lookup_does_not_explode_occurrences(spark, model, monkeypatch):
    plans, original_stage = [], language_model.stage

    def stage_spy(df):
        plans.append(get_physical_plan(df))
        return original_stage(df)

    monkeypatch.setattr(language_model, "stage", stage_spy)
    monkeypatch.setattr(gram_lookup, "KEYS_PER_BUCKET", 200)
    reference = SuffixTree(TRAINING, SuffixTreeConfig())
    rows = assign_ids([*TRAINING[:60], *["red fish in"] * 300])
    all_rare_model = replace(model, head_count=model.n_tokens + 1)
    actual = collect_by_key(
        all_rare_model.score(documents(spark, rows)), "doc_id", *SCORES
    )
    assert actual == {
        doc_id: pytest.approx(reference.score(text), rel=1e-7) for doc_id, text in rows
    }
    assert plans and not any("explode(rare_grams" in plan for plan in plans)


def test_unknown_keys_add_zero_gain_even_in_empty_bucket(spark, monkeypatch):
    monkeypatch.setattr(gram_lookup, "KEYS_PER_BUCKET", 1)
    doc_keys = [(1, [5, -1, 5, 6]), (2, [2**62]), (3, [])]
    doc_keys = spark.createDataFrame(doc_keys, "row bigint, keys array<bigint>")
    gains_df = spark.createDataFrame(
        [(5, 0.5), (-1, 2.0), (-(2**63), 9.0)], "key bigint, gain double"
    )
    assert collect_by_key(gram_lookup.sum_gains(doc_keys, gains_df), "row", "gain") == {
        1: 3.0,
        2: 0.0,
    }
