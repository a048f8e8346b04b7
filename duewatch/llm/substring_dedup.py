"""Exact substring deduplication using a distributed, depth-limited radix sort of all suffixes.

Suffixes are hash-partitioned by anchor into buckets ("cells") so that identical windows are
co-located, and each cell is sorted by one task. Three techniques keep cells small for any corpus:

- Before every shuffle, duplicate bundles are marked as repeated and then partitioned by document.
- Windows with a hot anchor, one that would fill a cell alone, are partitioned by all their bytes.
- A task writes to at most ``MAX_FAN_OUT`` cells. A larger corpus takes additional passes, one per
  digit of the cell id, which keeps shuffle blocks large enough to compress well.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from duewatch.llm.batches import runs, values
from duewatch.llm.frames import annotate, select_text_bytes, stage, text_bytes, total
from duewatch.llm.suffix_sort import COLUMN_TYPES, Bundles, Windows, mix_bits

CELL_BYTES = 3 * 2**20
MAX_FAN_OUT = 512

# Expected occurrences of each hot anchor in the sample used to detect skew. The sample only
# affects partitioning: the result is the same regardless of which anchors it selects.
HOT_ANCHOR_SAMPLE_HITS = 64

_SHUFFLE_BLOCK_SCHEMA = "cell bigint, columns array<binary>"
_SPAN_REMOVAL_SCHEMA = "struct<kept: binary, borders: array<bigint>>"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    cell_bytes: int = CELL_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes. Matches are computed on the original input and never cross
    document boundaries. Adds ``n_bytes``, the merged ``removed_spans`` (``start`` and exclusive
    ``end``) and ``kept_bytes``, which is binary because a span can split a multi-byte character.
    Each cell holds the suffixes of about ``cell_bytes`` of text.

    A null text is treated as empty, and texts are never truncated. Substrings repeated only within
    one document are kept. Rows with a null id are left intact and do not affect other rows. Rows
    that share an id count as one document: they are not deduplicated against each other, and the
    same spans are removed from each, clipped to its length.
    """
    texts = select_text_bytes(docs).filter(col("doc_id").isNotNull())
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_cells = max(ceil(total(texts, octet_length("text")) / cell_bytes), parallelism)
    partitioner = _Dealer.into(n_cells, Windows(min_bytes), cell_bytes, max_fan_out)
    partitioner = replace(partitioner, crowded=_find_hot_anchors(texts, partitioner))

    # Use a deterministic order so that a retried task marks the same bundles as duplicates.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    blocks = sorted_texts.mapInArrow(
        partial(_Dealer.deal_texts, partitioner), _SHUFFLE_BLOCK_SCHEMA
    )
    for digit in range(1, partitioner.passes):
        blocks = _repartition_cells(blocks, partitioner, digit)
    duplicate_spans = blocks.groupBy("cell").applyInArrow(
        lambda cell: partitioner.sort_cell(cell), "doc_id bigint, span bigint"
    )
    spans = (
        stage(duplicate_spans)
        .groupBy("doc_id")
        .agg(collect_list("span").alias("spans"))
    )
    return annotate(
        docs,
        col("doc_id"),
        spans,
        lambda matched: _span_removal_columns(matched["spans"]),
    )


@dataclass(frozen=True)
class _Dealer:
    """Radix-partitions bundles into cells whose ids have ``passes`` digits in base ``fan_out``."""

    windows: Windows
    batch_bytes: int
    fan_out: int
    passes: int
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    @classmethod
    def into(
        cls, n_cells: int, windows: Windows, batch_bytes: int, max_fan_out: int
    ) -> "_Dealer":
        passes = next(n for n in range(1, 64) if max_fan_out**n >= n_cells)
        return cls(windows, batch_bytes, ceil(n_cells ** (1 / passes)), passes)

    def deal_texts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_prefixes = self.fan_out ** (self.passes - 1)
        for batch_idx, bundles in enumerate(
            self._bundled(batches), TaskContext.get().partitionId()
        ):
            yield self._parcels(bundles, batch_idx % n_prefixes * self.fan_out, 0)

    def deal_cell(self, blocks: pa.Table, digit: int) -> pa.Table:
        repartitioned = self._parcels(
            self._unpacked(blocks), blocks["cell"][0].as_py(), digit
        )
        return pa.Table.from_batches([repartitioned])

    def sort_cell(self, blocks: pa.Table) -> pa.Table:
        doc_id, start, end = self.windows.repeated_spans(self._unpacked(blocks))
        return pa.table({"doc_id": doc_id, "span": start << 32 | end})

    def count_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for bundles in self._bundled(batches):
            hashes = self.windows.anchor_hashes(bundles)[~bundles.repeated]
            anchors, counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch({"anchor": anchors.view(np.int64), "bundles": counts})

    def _bundled(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Bundles]:
        for chunks in _chunk_texts(batches, self.batch_bytes, self.windows.depth):
            doc_ids, starts, texts = zip(*chunks, strict=True)
            yield self.windows.settle_copies(
                self.windows.bundle(np.array(doc_ids), np.array(starts), list(texts))
            )

    def _unpacked(self, blocks: pa.Table) -> Bundles:
        decompress = zstandard.ZstdDecompressor().decompress
        compressed_columns = zip(*blocks["columns"].to_pylist(), strict=True)
        *columns, text = (
            np.frombuffer(b"".join(map(decompress, buffers)), dtype)
            for buffers, dtype in zip(compressed_columns, COLUMN_TYPES, strict=True)
        )
        bundles = Bundles(*columns, text.reshape(-1, self.windows.row_bytes))
        return self.windows.settle_copies(bundles)

    def _routes(self, bundles: Bundles) -> tuple[Bundles, np.ndarray]:
        """Return the bundles and their partition hashes, splitting bundles with hot anchors."""
        keys = self.windows.anchor_hashes(bundles)
        if len(self.crowded):
            nearest_hot = self.crowded.take(
                np.searchsorted(self.crowded, keys), mode="clip"
            )
            is_hot = (nearest_hot == keys) & ~bundles.repeated
            if (bundles.count[is_hot] > 1).any():
                split_bundles = self.windows.unbundle(bundles, is_hot)
                return self._routes(self.windows.settle_copies(split_bundles))
            keys[is_hot] = self.windows.first_window_hashes(
                bundles, np.flatnonzero(is_hot)
            )
        keys[bundles.repeated] = bundles.doc_id[bundles.repeated].view(np.uint64)
        return bundles, mix_bits(keys)

    def _parcels(
        self, bundles: Bundles, source_cell: int, digit: int
    ) -> pa.RecordBatch:
        """Build one compressed shuffle block per non-empty target cell.

        Target cell ids differ from ``source_cell`` only at position ``digit``.
        """
        bundles, hashes = self._routes(bundles)
        place_value = self.fan_out**digit
        digits = (hashes // place_value % self.fan_out).astype(np.int32)
        target_cells = (
            source_cell
            + (digits.astype(np.int64) - source_cell // place_value % self.fan_out)
            * place_value
        )
        order = np.argsort(digits, kind="stable")
        compress = zstandard.ZstdCompressor(level=3).compress
        block_rows = [order[start:end] for start, end in runs(digits[order])]
        compressed_blocks = [
            [compress(column.tobytes()) for column in bundles.take(rows).columns()]
            for rows in block_rows
        ]
        return pa.record_batch(
            {
                "cell": [target_cells[rows[0]] for rows in block_rows],
                "columns": compressed_blocks,
            }
        )


def _repartition_cells(
    blocks: DataFrame, partitioner: _Dealer, digit: int
) -> DataFrame:
    by_cell = blocks.groupBy("cell")
    return by_cell.applyInArrow(
        lambda cell: partitioner.deal_cell(cell, digit), _SHUFFLE_BLOCK_SCHEMA
    )


def _chunk_texts(
    batches: Iterator[pa.RecordBatch], batch_bytes: int, window_bytes: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Yield size-bounded lists of (doc_id, start, text), splitting long texts with overlap."""
    chunks, buffered_bytes = [], 0
    for batch in batches:
        for doc_id, text in zip(values(batch["doc_id"]), batch["text"], strict=True):
            text = text.as_py()
            for start in range(0, len(text) - window_bytes + 1, batch_bytes):
                chunks.append(
                    (
                        doc_id,
                        start,
                        text[start : start + batch_bytes + window_bytes - 1],
                    )
                )
                buffered_bytes += len(chunks[-1][2])
                if buffered_bytes >= batch_bytes:
                    yield chunks
                    chunks, buffered_bytes = [], 0
    if chunks:
        yield chunks


def _find_hot_anchors(texts: DataFrame, partitioner: _Dealer) -> np.ndarray:
    """Return anchors estimated to fill at least half a cell, so at most two per cell."""
    hot_threshold = partitioner.batch_bytes // (partitioner.windows.slack + 2)
    sample_modulus = max(hot_threshold // HOT_ANCHOR_SAMPLE_HITS, 1)
    hot_anchors = (
        texts.filter(pmod(xxhash64("doc_id"), lit(sample_modulus)) == 0)
        .mapInArrow(
            partial(_Dealer.count_anchors, partitioner), "anchor bigint, bundles bigint"
        )
        .groupBy("anchor")
        .agg(F.sum("bundles").alias("bundles"))
        .filter(col("bundles") * sample_modulus >= hot_threshold)
    )
    return np.sort(hot_anchors.toArrow()["anchor"].to_numpy().view(np.uint64))


def _span_removal_columns(spans: Column) -> dict[str, Column]:
    result = arrow_udf(_remove_spans_batch, _SPAN_REMOVAL_SCHEMA)(text_bytes(), spans)
    boundaries = result["borders"]
    starts = F.filter(boundaries, lambda _, i: i % 2 == 0).alias("start")
    ends = F.filter(boundaries, lambda _, i: i % 2 == 1).alias("end")
    return {
        "n_bytes": octet_length(text_bytes()).cast("bigint"),
        "removed_spans": arrays_zip(starts, ends),
        "kept_bytes": result["kept"],
    }


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = list(map(_remove_spans, values(texts), values(spans)))
    return pa.array(
        results, pa.struct({"kept": pa.binary(), "borders": pa.list_(pa.int64())})
    )


def _remove_spans(text: bytes, spans: np.ndarray | None) -> tuple[bytes, list[int]]:
    """Return the text with the spans removed, and a flat list of merged start and end offsets."""
    spans = [] if spans is None else np.sort(spans[spans >> 32 < len(text)])
    if not len(spans):
        return text, []
    starts = spans >> 32
    ends = np.minimum(np.maximum.accumulate(spans % 2**32), len(text))
    has_gap = starts[1:] > ends[:-1]
    merged = np.column_stack(
        [starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]]
    )
    boundaries = merged.ravel().tolist()
    retained_ranges = zip(
        [0, *boundaries[1::2]], [*boundaries[::2], len(text)], strict=True
    )
    return b"".join(text[start:end] for start, end in retained_ranges), boundaries
