"""Spaced seeds detect benchmark passages despite word substitutions, without false positives."""

from itertools import combinations

import pytest

from duewatch.llm.decontamination import OverlapConfig, flag_contamination
from duewatch.sources.literals import create_literal_df
from tests.helpers import collect_by_key
from tests.llm.brute_force import leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_ids,
    generate_prose,
    substitute_words,
)

# Synthetic benchmark items.
ITEMS = [
    (1, generate_prose("a", 13)),
    (2, generate_prose("b", 30)),
    (3, generate_prose("c", 9)),
    (4, generate_prose("d", 5)),
]


def run_contamination_check(spark, rows, items=ITEMS):
    benchmark_df = create_literal_df(spark, "item_id bigint, text string", items)
    return flag_contamination(documents(spark, rows), benchmark_df)


def test_overlaps_match_brute_force(spark):
    text_13_words, text_30_words, text_9_words, text_5_words = (
        text for _, text in ITEMS
    )
    substitutions = [*combinations(range(13), 2), (0, 6, 12), (3, 4, 5)]
    passages = [
        *(substitute_words(text_13_words, positions) for positions in substitutions),
        text_30_words.upper().replace(" ", ", "),
        substitute_words(text_30_words, range(0, 30, 7)),
        " ".join(text_30_words.split()[5:15]),
        f"{text_13_words} {text_9_words}",
        substitute_words(text_9_words, [4]),
        text_5_words,
    ]
    embedded = (
        f"{generate_prose(n, n % 7)} {text} {generate_prose(-n, n % 3)}"
        for n, text in enumerate(passages)
    )
    rows = assign_ids([*EDGE_CASE_TEXTS, *embedded])
    actual = collect_by_key(
        run_contamination_check(spark, rows),
        "doc_id",
        "item_ids",
        "n_leaked_words",
        "contaminated",
    )
    expected = {doc_id: leaks(text, ITEMS) for doc_id, text in rows}
    assert actual == {doc_id: (*leak, leak[1] > 0) for doc_id, leak in expected.items()}
    assert sum(contaminated for *_, contaminated in actual.values()) == 78 + 4


def test_item_shorter_than_mask_requires_full_match(spark):
    short_text = generate_prose("e", 7)
    # Synthetic benchmark items.
    items = [(1, short_text), (2, "Quokka?"), (3, "..."), (4, short_text)]
    texts = [
        short_text,
        f"a {short_text.upper()}, quokka",
        substitute_words(short_text, [3]),
        "quokkas ...",
        None,
    ]
    contaminated_df = run_contamination_check(
        spark, list(enumerate(texts)), items
    ).filter("contaminated")
    assert collect_by_key(contaminated_df, "doc_id", "item_ids", "n_leaked_words") == {
        0: ([1], 7),
        1: ([1, 2], 8),
    }


def test_detects_passage_at_end_of_long_document(spark):
    rows = [
        (1, f"{generate_prose(1, 200_000)} {ITEMS[1][1]}"),
        (2, generate_prose(2, 200_000)),
    ]
    assert collect_by_key(
        run_contamination_check(spark, rows), "doc_id", "n_leaked_words"
    ) == {1: 30, 2: 0}


def test_handles_nulls_and_duplicates_in_documents_and_benchmark(spark):
    leaked_text = ITEMS[0][1]
    null_id_text = ITEMS[1][1]
    items = [
        (7, leaked_text),
        (7, leaked_text),
        (5, leaked_text),
        (None, null_id_text),
        (8, None),
        (9, ""),
    ]
    rows = [
        (None, leaked_text),
        (1, leaked_text),
        (1, leaked_text),
        (1, "clean"),
        (2, null_id_text),
    ]
    actual = (
        run_contamination_check(spark, rows, items)
        .orderBy("doc_id", "contaminated")
        .collect()
    )
    assert [(row.doc_id, row.contaminated, row.item_ids) for row in actual] == [
        (None, True, [5]),
        (1, False, []),
        (1, True, [5]),
        (1, True, [5]),
        (2, True, []),
    ]
    assert run_contamination_check(spark, rows, []).filter("contaminated").isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapConfig(masks=("11111111",))
