"""Validate the corpus jobs on the sample tables against SQL or brute-force references."""

import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pytest

from duewatch.llm import queries
from duewatch.llm.language_model import SuffixTreeConfig
from duewatch.llm.queries_sql import NEAR_DUPLICATE_REPORT_SQL, QUALITY_VERDICTS_SQL
from tests.compare import assert_same_rows
from tests.helpers import collect_by_key
from tests.llm.brute_force import SuffixTree, cut_substrings, removed_lines, token_ids
from tests.llm.corpus import read_text_rows


def checksum(ids: list[int]) -> int:
    return crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.quality_verdicts, QUALITY_VERDICTS_SQL),
        (queries.near_duplicate_report, NEAR_DUPLICATE_REPORT_SQL),
    ],
    ids=["quality", "near_duplicates"],
)
def test_job_matches_reference_sql(spark, medium_dir, job, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(job(spark, medium_dir), connection.sql(sql).to_arrow_table())


def test_quality_verdicts_agree_with_labels(spark, medium_dir):
    labels_df = queries.read_table(spark, medium_dir, "labels")
    verdicts_df = queries.quality_verdicts(spark, medium_dir).join(labels_df, "doc_id")
    confusion_matrix = Counter(
        (row.quality, row.kept) for row in verdicts_df.filter("!base_failed").collect()
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_packed_piece_checksums_match_token_ids(spark, small_dir):
    tokens_by_doc = {
        doc_id: token_ids(text, 2) for doc_id, text in read_text_rows(small_dir)
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            tokens_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    n_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert 4096 * len({piece.sequence_id for piece in pieces}) < n_tokens + 4096


def test_token_files_round_trip_every_document(spark, small_dir):
    expected, start = {}, 0
    for doc_id, text in sorted(read_text_rows(small_dir)):
        ids = token_ids(text, 1)
        expected[doc_id], start = (start, len(ids), checksum(ids)), start + len(ids)
    result_df = queries.token_file_round_trip(spark, small_dir)
    assert (
        collect_by_key(result_df, "doc_id", "start", "n_tokens", "ids_crc32")
        == expected
    )


def test_substring_report_summarizes_removed_spans(spark, small_dir):
    expected = {}
    for doc_id, (kept_bytes, spans) in cut_substrings(
        read_text_rows(small_dir), 50
    ).items():
        n_removed = sum(end - start for start, end in spans)
        expected[doc_id] = (
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
    report_df = queries.repeated_substring_report(spark, small_dir)
    assert (
        collect_by_key(
            report_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )


def test_line_deduplication_matches_brute_force(spark, medium_dir):
    deduped_df = queries.line_deduplicated_documents(spark, medium_dir)
    assert collect_by_key(deduped_df, "doc_id", "removed_lines") == removed_lines(
        read_text_rows(medium_dir), 3
    )


def test_language_model_trains_on_90_percent_split(spark, small_dir):
    rows = read_text_rows(small_dir)
    held_out = {doc_id: crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows}
    reference = SuffixTree(
        [text for doc_id, text in rows if not held_out[doc_id]], SuffixTreeConfig()
    )
    actual = {
        row.doc_id: row
        for row in queries.language_model_scores(spark, small_dir).collect()
    }
    assert len(actual) == len(rows)
    for doc_id, text in rows:
        row = actual[doc_id]
        assert (row.held_out, row.train_tokens) == (
            held_out[doc_id],
            reference.n_tokens,
        )
        scores = (row.n_tokens, row.n_known, row.base_score, row.score)
        assert scores == pytest.approx(reference.score(text))


def test_contamination_report_flags_documents_containing_benchmark_items(
    spark, medium_dir
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(text) for _, text in read_text_rows(medium_dir, "benchmark")]
    texts = {doc_id: normalize(text) for doc_id, text in read_text_rows(medium_dir)}
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    actual = collect_by_key(
        queries.contamination_report(spark, medium_dir), "doc_id", "contaminated"
    )
    assert any(expected.values())
    assert all(
        actual[doc_id] for doc_id, contains_item in expected.items() if contains_item
    )
    assert sum(actual.values()) <= 1.2 * sum(expected.values())
