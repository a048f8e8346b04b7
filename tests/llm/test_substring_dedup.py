"""Radix sort deduplication removes the same bytes as a brute-force lookup of all earlier windows."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duewatch.llm.substring_dedup import remove_repeated_substrings
from duewatch.llm.suffix_sort import Windows, group_equal_prefixes
from tests.llm.brute_force import cut_substrings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, assign_ids, generate_prose


@given(st.text("\0ab", max_size=300), st.integers(1, 20))
def test_groups_duplicate_windows_in_sorted_order(text, window_size):
    data = text.encode() * 2
    windows = [
        data[pos : pos + window_size] for pos in range(len(data) - window_size + 1)
    ]
    padded = np.frombuffer(data + bytes(7), np.uint8)
    positions, group_ids = group_equal_prefixes(
        padded, np.arange(len(windows)), window_size
    )
    duplicates = sorted(item for item in Counter(windows).items() if item[1] > 1)
    assert [
        (group_id, windows[pos]) for pos, group_id in zip(positions, group_ids)
    ] == [
        (group_id, window)
        for group_id, (window, count) in enumerate(duplicates)
        for _ in range(count)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("\0a", min_size=1, max_size=60), min_size=1), st.integers(3, 12)
)
def test_bundling_preserves_all_windows_in_repetitive_texts(texts, window_size):
    windows = Windows(window_size)
    doc_ids = np.arange(len(texts))
    bundles = windows.bundle(doc_ids, doc_ids * 0, [text.encode() for text in texts])
    spans = zip(*windows.repeated_spans(windows.settle_copies(bundles)))
    expected = cut_substrings(list(enumerate(texts)), window_size)
    assert {
        (doc_id, pos) for doc_id, start, end in spans for pos in range(start, end)
    } == {
        (doc_id, pos)
        for doc_id, (_, removed_spans) in expected.items()
        for span in removed_spans
        for pos in range(*span)
    }


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"cell_bytes": 3000, "max_fan_out": 6},
        {"min_bytes": 17, "cell_bytes": 20_000},
    ],
)
def test_single_and_multi_pass_dedup_match_brute_force(spark, options):
    rng = random.Random(1)
    source = generate_prose("source", 400)
    long_text = generate_prose("long", 12_000)
    starts = rng.choices(range(len(source) - 200), k=60)
    excerpts = [
        f"{generate_prose(pos, 5)}{source[pos : pos + 30 + pos % 90]}{generate_prose(-pos, 5)}"
        for pos in starts
    ]
    boilerplate_texts = [
        f"{generate_prose(n % 90, 4)} the same short footer line {generate_prose(-n, 4)}"
        for n in range(300)
    ]
    boundary_cases = [
        "y" * 49,
        "y" * 49,
        "z" * 50,
        "z" * 50,
        "x" * 70,
        "ab" * 40,
        "ba" * 30,
        "\0" * 60,
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[source] * 5,
        *excerpts,
        *boilerplate_texts,
        *boundary_cases,
        long_text,
        long_text[2900:9100],
    ]
    rng.shuffle(texts)
    rows = assign_ids(texts)
    actual = remove_repeated_substrings(documents(spark, rows), **options).collect()
    assert {
        row.doc_id: (
            row.kept_bytes,
            [(span.start, span.end) for span in row.removed_spans],
        )
        for row in actual
    } == cut_substrings(rows, options.get("min_bytes", 50))
    assert all(row.n_bytes == len((row.text or "").encode()) for row in actual)


def test_rows_with_same_id_are_one_document_and_null_id_rows_are_unchanged(spark):
    text = "a sentence that is made up and has well over fifty bytes in it"
    rows = [(None, text), (1, text), (1, text), (2, text), (2, text), (2, "short")]
    actual = (
        remove_repeated_substrings(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.kept_bytes.decode() for row in actual] == [text, text, text, "", "", ""]
