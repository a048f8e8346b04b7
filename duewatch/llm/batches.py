"""Helpers for iterating over a task's Arrow batches in bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose binary column holds at most ``slice_bytes`` plus one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
        for start, end in runs(slice_ids):
            yield batch.slice(start, end - start)


def runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end index of each run of consecutive equal keys."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(keys)] if len(keys) else [])


def values(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert a column with no numeric nulls to a list; several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each count into a single array."""
    counts = counts.astype(np.int64)
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
