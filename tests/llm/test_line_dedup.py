"""Winnowing detects every duplicate run of lines and keeps only the first occurrence."""

import random

import pytest

from duewatch.llm.line_dedup import remove_repeated_runs
from tests.helpers import collect_by_key
from tests.llm.brute_force import removed_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, assign_ids, generate_prose


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_removed_lines_match_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ("alpha", " alpha\r", "beta", "gamma", "delta", "", " ")
    random_texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(80)
    ]
    long_text = generate_prose(1, 60_000, words_per_line=3)
    rows = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *random_texts,
            long_text,
            f"new\n{long_text}",
            "same\n" * 5000,
        ]
    )
    deduped_df = remove_repeated_runs(documents(spark, rows), min_lines)
    assert collect_by_key(deduped_df, "doc_id", "removed_lines") == removed_lines(
        rows, min_lines
    )


def test_keeps_first_occurrence_and_extends_matches_in_both_directions(spark):
    rows = [
        (1, "a\nb\nc\nd\ne\nf"),
        (2, "before\na\nb\n\nc\nd\ne\nf\nafter"),
        (3, "a\nb\nother\nc\nd"),
        (4, "x\ny\nz\nx\ny\nz"),
        (5, "a\nb\nc"),
        (6, None),
        (7, ""),
    ]
    assert collect_by_key(
        remove_repeated_runs(documents(spark, rows)), "doc_id", "text", "n_lines"
    ) == {
        1: ("a\nb\nc\nd\ne\nf", 6),
        2: ("before\nafter", 9),
        3: ("a\nb\nother\nc\nd", 5),
        4: ("x\ny\nz", 6),
        5: ("", 3),
        6: (None, 0),
        7: ("", 1),
    }


def test_removes_duplicate_paragraph_regardless_of_line_count(spark):
    line = generate_prose(1, 60, words_per_line=60)
    rows = [(1, line), (2, f"a\nb\n{line}\nc"), (3, f"d\n {line}\r"), (4, line)]
    deduped_df = remove_repeated_runs(documents(spark, rows))
    assert collect_by_key(deduped_df, "doc_id", "text") == {
        1: line,
        2: "a\nb\nc",
        3: "d",
        4: "",
    }


def test_removes_duplicate_two_line_text_regardless_of_word_count(spark):
    text = generate_prose(1, 24)
    rows = [(1, text), (2, text), (3, "a\nb"), (4, "a\n\nb"), (5, "a")]
    deduped_df = remove_repeated_runs(documents(spark, rows))
    assert collect_by_key(deduped_df, "doc_id", "text") == {
        1: text,
        2: "",
        3: "a\nb",
        4: "",
        5: "a",
    }


def test_short_run_word_count_is_summed_across_lines(spark):
    eight_words = "a b c d\n\ne f\tg h"
    seven_words = "i  j k l\nm n o"
    rows = [
        (1, f"{eight_words}\nx\n{eight_words}"),
        (2, f"{seven_words}\ny\n{seven_words}"),
    ]
    deduped_df = remove_repeated_runs(documents(spark, rows))
    assert collect_by_key(deduped_df, "doc_id", "removed_lines") == {
        1: [4, 5, 6],
        2: [],
    }


def test_duplicate_rows_get_same_result_and_null_id_rows_are_unchanged(spark):
    text = "a\nb\nc"
    rows = [(None, text), (1, text), (1, text), (2, text), (2, text)]
    actual = remove_repeated_runs(documents(spark, rows)).orderBy("doc_id").collect()
    assert [(row.doc_id, row.text) for row in actual] == [*rows[:3], (2, ""), (2, "")]
