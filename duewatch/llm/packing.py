"""Cost-balanced packing of tokenized documents into training sequences.

With attention masked at document boundaries, a piece of n tokens costs about n + c * n * n per
training step. Sequences of equal length can therefore vary widely in cost, and the most expensive
one determines the batch time. To balance cost, pieces are assigned in descending length order to
the lowest-cost sequence with enough remaining capacity.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from heapq import heappop, heappush
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from duewatch.llm.batches import slice_batches, values
from duewatch.llm.frames import select_text_bytes, total
from duewatch.llm.tokenizing import Vocabulary

# Attention cost per token squared, relative to dense layers, at hidden size 4,096: 4 d / 24 d^2.
ATTENTION_COST = 1 / (6 * 4096)

POOL_BYTES = 8 * 2**20
ROW_OVERHEAD_BYTES = 64

_CHUNK_SCHEMA = "doc_id bigint, start bigint, doc_tokens bigint, ids binary"
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, token_ids binary"
)


class Placement(NamedTuple):
    """A chunk slice of ``length`` tokens from ``skipped``, placed at ``offset`` in a sequence."""

    chunk: int
    skipped: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    attention_cost: float = ATTENTION_COST,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start`` and
    encoded in ``token_ids`` as little-endian unsigned 32-bit integers. It is placed at ``offset``
    in ``sequence_id``; offsets are contiguous, but sequence ids are not. The corpus is
    hash-partitioned into pools of about ``pool_bytes`` of text, and each pool needs less than one
    sequence of padding.

    A null or empty text yields only the end-of-document token, and a long text is split into as
    many pieces as needed. Every row is packed, including duplicates and rows with a null id. Length
    ties are broken by id and content, so the result is independent of input order and partitioning.
    """
    texts = select_text_bytes(docs)
    n_pools = max(
        ceil(total(texts, octet_length("text") + ROW_OVERHEAD_BYTES) / pool_bytes), 1
    )
    dtype = vocabulary.dtype

    def pack_pool(chunks: pa.Table) -> pa.Table:
        return _pack_pool(chunks, dtype, capacity, attention_cost)

    return (
        texts.mapInArrow(
            partial(_tokenize_and_chunk, vocabulary, capacity), _CHUNK_SCHEMA
        )
        .withColumn("pool", pmod(xxhash64("doc_id", "start", "ids"), lit(n_pools)))
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECE_SCHEMA)
    )


def bin_pack_chunks(
    lengths: Sequence[int], capacity: int, attention_cost: float
) -> Iterator[Placement]:
    """Pack chunks of 1 to ``capacity`` tokens into the minimum number of sequences.

    Chunks that fit in no sequence are deferred to the end, then split to fill the remaining space.
    """
    used_tokens = [0] * ceil(sum(lengths) / capacity)
    cost_heap = [(0.0, sequence) for sequence in range(len(used_tokens))]
    no_fit_heap: list[tuple[int, float, int]] = []
    deferred_chunks = []
    for chunk in sorted(range(len(lengths)), key=lambda chunk: -lengths[chunk]):
        length = lengths[chunk]
        while no_fit_heap and no_fit_heap[0][0] + length <= capacity:
            heappush(cost_heap, heappop(no_fit_heap)[1:])
        while cost_heap and used_tokens[cost_heap[0][1]] + length > capacity:
            cost, sequence = heappop(cost_heap)
            heappush(no_fit_heap, (used_tokens[sequence], cost, sequence))
        if not cost_heap:
            deferred_chunks.append(chunk)
            continue
        cost, sequence = heappop(cost_heap)
        yield Placement(chunk, 0, length, sequence, used_tokens[sequence])
        used_tokens[sequence] += length
        heappush(cost_heap, (cost + length + attention_cost * length**2, sequence))

    by_free_space = sorted(
        range(len(used_tokens)), key=lambda sequence: -used_tokens[sequence]
    )
    for chunk in deferred_chunks:
        chunk_offset = 0
        while chunk_offset < lengths[chunk]:
            sequence = by_free_space[-1]
            length = min(
                lengths[chunk] - chunk_offset, capacity - used_tokens[sequence]
            )
            yield Placement(
                chunk, chunk_offset, length, sequence, used_tokens[sequence]
            )
            chunk_offset += length
            used_tokens[sequence] += length
            if used_tokens[sequence] == capacity:
                by_free_space.pop()


def _tokenize_and_chunk(
    vocabulary: Vocabulary, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = vocabulary.encoder()
    for batch in slice_batches(batches, "text"):
        chunks = [
            (
                row_idx,
                start,
                len(token_ids),
                token_ids[start : start + capacity].tobytes(),
            )
            for row_idx, token_ids in enumerate(map(encode, values(batch["text"])))
            for start in range(0, len(token_ids), capacity)
        ]
        row_indices, *columns = map(pa.array, zip(*chunks, strict=True))
        names = ["doc_id", "start", "doc_tokens", "ids"]
        yield pa.record_batch(
            [batch["doc_id"].take(row_indices), *columns], names=names
        )


def _pack_pool(
    chunks: pa.Table, dtype: str, capacity: int, attention_cost: float
) -> pa.Table:
    sort_keys = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    chunks = chunks.sort_by(sort_keys)
    token_ids = [np.frombuffer(buffer, dtype) for buffer in values(chunks["ids"])]
    placements = bin_pack_chunks(
        [len(chunk) for chunk in token_ids], capacity, attention_cost
    )
    sorted_placements = sorted(
        placements, key=lambda piece: (piece.sequence, piece.offset)
    )
    chunk_indices, chunk_offsets, lengths, sequences, offsets = np.array(
        sorted_placements, np.int64
    ).T
    pieces = (
        token_ids[piece.chunk][piece.skipped :][: piece.length]
        for piece in sorted_placements
    )
    return pa.table(
        {
            "doc_id": chunks["doc_id"].take(chunk_indices),
            "start": chunks["start"].to_numpy()[chunk_indices] + chunk_offsets,
            "length": lengths,
            "doc_tokens": chunks["doc_tokens"].take(chunk_indices),
            "sequence_id": (chunks["pool"][0].as_py() << 32) + sequences,
            "offset": offsets,
            "token_ids": [piece.astype("<u4").tobytes() for piece in pieces],
        }
    )
