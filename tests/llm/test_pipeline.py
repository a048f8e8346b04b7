"""Each pipeline stage applies its filter, and the remaining documents are packed into sequences."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from duewatch.llm.frames import stage
from duewatch.sources.literals import create_literal_df
from tests.helpers import collect_by_key
from tests.llm.brute_force import token_ids
from tests.llm.corpus import (
    CLASHING_NAMES,
    documents,
    generate_prose,
    substitute_words,
    with_clashing_columns,
)

ITEM = generate_prose("item", 20)
PASSAGE = generate_prose("passage", 60)
ROWS = [
    (1, f"{generate_prose(1, 48)}\n{PASSAGE}"),
    (2, "too short"),
    (3, f"{generate_prose(3, 48)}\n{PASSAGE}"),
    (4, PASSAGE),
    (5, generate_prose(5, 200, words_per_line=200)),
    (6, substitute_words(generate_prose(5, 200), [100])),
    (
        7,
        f"{generate_prose(7, 30)} {substitute_words(ITEM, [9])} {generate_prose(-7, 30)}",
    ),
    (8, generate_prose(8, 30_000)),
    (9, None),
    (10, ""),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = create_literal_df(spark, "item_id bigint, text string", [(1, ITEM)])
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_pipeline_packs_documents_that_pass_all_stages(spark, data_dir):
    retained_texts = {
        1: ROWS[0][1],
        3: generate_prose(3, 48),
        5: ROWS[4][1],
        8: ROWS[7][1],
    }
    token_counts_df = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    )
    expected = {
        doc_id: len(token_ids(text, 2)) for doc_id, text in retained_texts.items()
    }
    assert collect_by_key(token_counts_df, "doc_id", "sum(length)") == expected


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [2, 9, 10]),
        ("line_dedup", [4]),
        ("near_dedup", [6, 11]),
        ("decontamination", [7]),
    ],
)
def test_stage_drops_only_expected_rows_and_preserves_columns(
    spark, data_dir, name, dropped
):
    rows = [
        *ROWS,
        (11, generate_prose(11, 40)),
        (11, generate_prose(11, 40)),
        (None, generate_prose(12, 40)),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = stage(dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir))
    assert result_df.dtypes == docs_df.dtypes
    actual = result_df.collect()
    all_ids = sorted((doc_id for doc_id, _ in rows), key=str)
    assert sorted([*(row.doc_id for row in actual), *dropped], key=str) == all_ids
    assert {tuple(row[2:]) for row in actual} == {tuple(CLASHING_NAMES)}


def test_line_dedup_updates_n_chars_only_for_modified_texts(spark, data_dir):
    docs_df = documents(spark, [*ROWS[:3], (9, None)]).withColumn(
        "n_chars", lit(-1).cast("bigint")
    )
    deduped_df = corpus_pipeline.cut_repeated_lines(spark, docs_df, data_dir)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_by_key(deduped_df, "doc_id", "n_chars") == {
        1: -1,
        2: -1,
        3: len(generate_prose(3, 48)),
        9: -1,
    }


def test_packing_stage_handles_nulls_duplicates_and_empty_text(spark, data_dir):
    docs_df = with_clashing_columns(
        documents(spark, [(None, "a"), (1, None), (1, None), (2, "")])
    )
    pieces = (
        corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
        .orderBy("offset")
        .collect()
    )
    assert [(p.doc_id, p.length) for p in pieces] == [(None, 2), (1, 1), (1, 1), (2, 1)]


def test_all_stages_handle_empty_input(spark, data_dir):
    docs_df = documents(spark, [])
    for _, transform in corpus_pipeline.STAGES:
        docs_df = stage(transform(spark, docs_df, data_dir))
        assert docs_df.isEmpty()
