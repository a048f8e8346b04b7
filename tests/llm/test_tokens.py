"""Token IDs match the tokenizer library and round-trip through packed sequences and token files."""

import os
import random
from collections import Counter, defaultdict
from math import ceil
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException

from duewatch.llm.packing import ATTENTION_COST, bin_pack_chunks, pack_documents
from duewatch.llm.token_files import read_token_files, write_token_files
from duewatch.llm.tokenizing import Vocabulary
from tests.llm.brute_force import token_ids
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, assign_ids, generate_prose

EOS_TOKEN_ID = 2
ROWS = assign_ids(
    [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 20_000),
        *(generate_prose(n, 1 + n % 40) for n in range(200)),
    ]
)
EDGE_CASE_ROWS = [
    (None, "no id"),
    (None, None),
    (5, "twice"),
    (5, "twice"),
    (5, "another"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(EOS_TOKEN_ID)


@pytest.fixture(scope="module")
def encode(vocabulary):
    return vocabulary.encoder()


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row.token_ids, "<u4").tolist()


@settings(deadline=None, max_examples=400)
@given(
    st.text("aJsÉßÿ'.,!<|>1 \n\x1f\x85\xa0\u030c")
    | st.text()
    | st.sampled_from(EDGE_CASE_TEXTS)
)
def test_per_word_encoding_matches_full_text_encoding(encode, text):
    assert encode((text or "").encode()).tolist() == token_ids(text, EOS_TOKEN_ID)


def test_whitespace_preserving_tokenizer_encodes_full_text():
    tokenizer_file = "byte_bpe_50k.json"
    encode = Vocabulary.load(
        EOS_TOKEN_ID, os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    ).encoder()
    for text in EDGE_CASE_TEXTS[1:]:
        assert encode(text.encode()).tolist() == token_ids(
            text, EOS_TOKEN_ID, tokenizer_file
        )


@given(st.lists(st.integers(1, 32), max_size=60))
def test_assigns_each_chunk_to_lowest_cost_sequence_with_capacity(lengths):
    fill_levels, costs = ([0] * ceil(sum(lengths) / 32) for _ in range(2))
    packed_lengths = [0] * len(lengths)
    for piece in bin_pack_chunks(lengths, 32, 0.25):
        if piece.length == lengths[piece.chunk]:
            candidate_costs = [
                cost
                for cost, fill in zip(costs, fill_levels)
                if fill + piece.length <= 32
            ]
            assert costs[piece.sequence] == min(candidate_costs)
        assert (piece.offset, piece.skipped) == (
            fill_levels[piece.sequence],
            packed_lengths[piece.chunk],
        )
        fill_levels[piece.sequence] += piece.length
        packed_lengths[piece.chunk] += piece.length
        costs[piece.sequence] += piece.length + 0.25 * piece.length**2
    assert packed_lengths == lengths
    assert max(fill_levels, default=0) <= 32


def test_bin_packing_has_lower_cost_variance_than_sequential_packing():
    rng = random.Random(1)
    lengths = [min(int(rng.lognormvariate(5.5, 1)) + 1, 2000) for _ in range(3000)]
    balanced_costs = Counter()
    sequential_costs = Counter()
    for piece in bin_pack_chunks(lengths, 4096, ATTENTION_COST):
        balanced_costs[piece.sequence] += piece.length**2
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        sequential_costs[start // 4096] += length**2
    assert np.std(list(balanced_costs.values())) < 0.6 * np.std(
        list(sequential_costs.values())
    )


def test_packed_pieces_reconstruct_documents_and_fill_sequences(spark, vocabulary):
    def pack_and_collect(num_partitions):
        docs_df = documents(spark, ROWS, num_partitions)
        pieces_df = pack_documents(docs_df, vocabulary, capacity=256, pool_bytes=50_000)
        return pieces_df.orderBy("sequence_id", "offset").collect()

    pieces = pack_and_collect(1)
    fill_levels = Counter()
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        assert (piece.offset, piece.length) == (
            fill_levels[piece.sequence_id],
            len(unpack_token_ids(piece)),
        )
        fill_levels[piece.sequence_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece)
    assert tokens_by_doc == {
        doc_id: token_ids(text, EOS_TOKEN_ID) for doc_id, text in ROWS
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    assert max(fill_levels.values()) <= 256
    assert fill_levels.total() > 0.98 * 256 * len(fill_levels)
    assert pack_and_collect(5) == pieces


def test_packing_preserves_duplicate_and_null_id_rows(spark, vocabulary):
    pieces = pack_documents(documents(spark, EDGE_CASE_ROWS), vocabulary).collect()
    assert Counter(
        (piece.doc_id, *unpack_token_ids(piece)) for piece in pieces
    ) == Counter(
        (doc_id, *token_ids(text, EOS_TOKEN_ID)) for doc_id, text in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("end_id", [EOS_TOKEN_ID, 70_000])
def test_token_files_store_all_ids_in_order(spark, tmp_path, end_id):
    output_dir = tmp_path / "token files"
    rows = sorted(
        [*ROWS, *EDGE_CASE_ROWS],
        key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""),
    )
    expected = [token_ids(text, end_id) for _, text in rows]
    docs_df = documents(spark, rows)
    vocabulary = Vocabulary.load(end_id)
    shards = (
        write_token_files(docs_df, str(output_dir), vocabulary, 50_000)
        .orderBy("shard")
        .collect()
    )

    assert len(shards) > 2
    memmaps = [
        np.memmap(output_dir / f"{shard.name}.tokens", shard.dtype, "r")
        for shard in shards
    ]
    assert memmaps[0].itemsize == (2 if end_id == EOS_TOKEN_ID else 4)
    all_tokens = np.concatenate(memmaps).tolist()
    assert all_tokens == [token for ids in expected for token in ids]

    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [unpack_token_ids(row) for row in stored_rows] == expected
    assert [
        all_tokens[row.start : row.start + row.n_tokens] for row in stored_rows
    ] == expected


def test_reads_only_complete_files_listed_in_manifest(
    spark, tmp_path: Path, vocabulary
):
    docs_df = documents(spark, [(1, "some words")])
    (tmp_path / "shard-000000-lost.tokens").write_bytes(b"left by a lost executor")
    (shard,) = write_token_files(docs_df, str(tmp_path), vocabulary).collect()
    (stored_row,) = read_token_files(spark, str(tmp_path)).collect()
    assert unpack_token_ids(stored_row) == token_ids("some words", EOS_TOKEN_ID)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(tmp_path), vocabulary)

    (tmp_path / f"{shard.name}.tokens").write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="not as long as the manifest says"):
        read_token_files(spark, str(tmp_path)).collect()
