"""Suffix bundling and a depth-limited radix sort for finding duplicate substrings.

Suffixes are compared on their first ``depth`` bytes, called a window. A window's anchor is its
minimizer: the substring of length ``depth // 3`` with the smallest hash. Equal windows therefore
have equal anchors. Adjacent windows usually share an anchor and are shuffled as one bundle that
stores their bytes once. This takes under four bytes per input byte, versus fifty without bundling.
"""

from dataclasses import dataclass, fields, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from duewatch.llm.batches import concat_ranges

_POSITION_BATCH_SIZE = 2**15
_POSITION_MASK = np.uint64(2**16 - 1)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def group_equal_prefixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group suffixes by their first ``depth`` bytes with an MSD radix sort, keeping duplicates.

    Returns indices into ``starts`` in sort order, along with their group IDs. Each pass splits the
    groups on the next digit and drops singletons. A digit is as many bytes as fit in 64 bits
    alongside the group ID. ``data`` must extend at least seven bytes past the last window.
    """
    words = _sliding_uint64_view(data)
    indices = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.uint64)
    offset = 0
    while offset < depth and len(indices):
        width = min((64 - int(group_ids[-1]).bit_length()) // 8, depth - offset)
        digits = words[starts[indices] + offset].byteswap() >> (64 - 8 * width)
        keys = digits if width == 8 else (group_ids << 8 * width) | digits
        order = np.argsort(keys)
        keys = keys[order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        is_duplicate = ~(is_group_start & np.append(is_group_start[1:], True))
        indices = indices[order[is_duplicate]]
        group_ids = np.cumsum(is_group_start[is_duplicate], dtype=np.uint64) - 1
        offset += width
    return indices, group_ids.astype(np.intp)


@dataclass(frozen=True)
class Bundles:
    """A columnar batch of bundles, each ``count`` consecutive windows from ``start`` in a document.

    Each row of ``text`` holds a bundle's zero-padded bytes, and ``anchor`` is an offset into that
    row. Neither is needed once the bundle is marked ``repeated``.
    """

    doc_id: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    repeated: np.ndarray
    text: np.ndarray

    def columns(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def take(self, rows: np.ndarray) -> "Bundles":
        return Bundles(*(column.take(rows, axis=0) for column in self.columns()))


COLUMN_TYPES = (np.int64, np.int32, np.uint8, np.uint8, np.bool_, np.uint8)


@dataclass(frozen=True)
class Windows:
    """Operations on bundles of ``depth``-byte windows."""

    depth: int

    def __post_init__(self) -> None:
        if not 3 <= self.depth <= 380:
            raise ValueError("Windows must be 3 to 380 bytes long.")

    @property
    def anchor_bytes(self) -> int:
        return self.depth // 3

    @property
    def slack(self) -> int:
        """Number of bytes in a window outside its anchor."""
        return self.depth - self.anchor_bytes

    @property
    def row_bytes(self) -> int:
        """Row width: the longest bundle, a spare byte, and padding to read a full digit there."""
        return self.depth + self.slack + 8

    def bundle(
        self, doc_ids: np.ndarray, starts: np.ndarray, texts: list[bytes]
    ) -> Bundles:
        """Bundle all windows of ``texts``; ``starts`` gives each text's offset in its document."""
        sizes = np.array([len(text) for text in texts])
        text_offsets = np.cumsum(sizes) - sizes
        window_ends = text_offsets + np.maximum(sizes - self.depth + 1, 0)
        data = np.frombuffer(b"".join([*texts, bytes(self.row_bytes)]), np.uint8)

        anchors = self._anchor_offsets(data, sizes.sum())
        is_boundary = np.append(True, np.append(anchors[1:] + 1 != anchors[:-1], True))
        is_boundary[text_offsets] = is_boundary[window_ends] = True
        bounds = np.flatnonzero(is_boundary)
        text_idx = np.searchsorted(text_offsets, bounds[:-1], "right") - 1
        valid = bounds[:-1] < window_ends[text_idx]
        offsets = bounds[:-1][valid]
        counts = np.diff(bounds)[valid]
        text_idx = text_idx[valid]
        return Bundles(
            doc_ids[text_idx],
            (offsets - text_offsets[text_idx] + starts[text_idx]).astype(np.int32),
            counts.astype(np.uint8),
            anchors[offsets],
            np.zeros(len(offsets), bool),
            self._rows(data, offsets, counts),
        )

    def anchor_hashes(self, bundles: Bundles) -> np.ndarray:
        starts = self._row_starts(np.arange(len(bundles.count))) + bundles.anchor
        return _hash_substrings(bundles.text.ravel(), starts, self.anchor_bytes)

    def first_window_hashes(self, bundles: Bundles, rows: np.ndarray) -> np.ndarray:
        return _hash_substrings(
            bundles.text.ravel(), self._row_starts(rows), self.depth
        )

    def unbundle(self, bundles: Bundles, mask: np.ndarray) -> Bundles:
        """Split the bundles selected by ``mask`` into one bundle per window, keeping the rest."""
        repeats = np.where(mask, bundles.count, 1)
        rows = np.repeat(np.arange(len(repeats)), repeats)
        offsets = concat_ranges(repeats)
        counts = np.where(mask, 1, bundles.count)[rows]
        data = np.append(bundles.text, np.zeros(self.row_bytes, np.uint8))
        return Bundles(
            bundles.doc_id[rows],
            (bundles.start[rows] + offsets).astype(np.int32),
            counts,
            (bundles.anchor[rows] - offsets).astype(np.uint8),
            bundles.repeated[rows],
            self._rows(data, self._row_starts(rows) + offsets, counts),
        )

    def settle_copies(self, bundles: Bundles) -> Bundles:
        """Mark bundles that also occur in an earlier document as repeated, and zero their text.

        The earlier occurrence represents them in all subsequent comparisons.
        """
        rows = np.flatnonzero(~bundles.repeated)
        # Zero bytes can be text or padding, so store the length in the spare byte to disambiguate.
        length_offset = self.depth + self.slack
        text = bundles.text.copy()
        text[:, length_offset] = bundles.count
        indices, group_ids = group_equal_prefixes(
            text.ravel(), self._row_starts(rows), length_offset + 1
        )
        doc_ids = bundles.doc_id[rows[indices]]
        duplicate_rows = rows[
            indices[doc_ids > _reduce_per_group(np.minimum, doc_ids, group_ids)]
        ]
        repeated = bundles.repeated.copy()
        repeated[duplicate_rows] = True
        text[:, length_offset] = text[duplicate_rows] = 0
        return replace(bundles, repeated=repeated, text=text)

    def repeated_spans(
        self, bundles: Bundles
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (doc_id, start, end) of spans covering all windows seen in an earlier document."""
        candidate_rows = self._contested(bundles)
        rows = np.repeat(candidate_rows, bundles.count[candidate_rows])
        starts = self._row_starts(rows) + concat_ranges(bundles.count[candidate_rows])
        indices, group_ids = group_equal_prefixes(
            bundles.text.ravel(), starts, self.depth
        )
        doc_ids = bundles.doc_id[rows[indices]]
        duplicate_starts = np.sort(
            starts[indices[doc_ids > _reduce_per_group(np.minimum, doc_ids, group_ids)]]
        )

        run_starts = np.flatnonzero(np.diff(duplicate_starts, prepend=-2) != 1)
        repeated_rows = np.flatnonzero(bundles.repeated)
        flat_offsets = np.append(
            duplicate_starts[run_starts], self._row_starts(repeated_rows)
        )
        counts = np.append(
            np.diff(run_starts, append=len(duplicate_starts)),
            bundles.count[repeated_rows],
        )
        span_rows, offsets = np.divmod(flat_offsets, self.row_bytes)
        span_starts = bundles.start[span_rows] + offsets
        return (
            bundles.doc_id[span_rows],
            span_starts,
            span_starts + counts + self.depth - 1,
        )

    def _contested(self, bundles: Bundles) -> np.ndarray:
        """Return rows that may share a window with another document; only these need a full sort.

        Every window has at least half of its slack on one side of its anchor, so checking two
        suffixes per bundle covers all of its windows.
        """
        half_slack = (self.slack + 1) // 2
        depth = self.anchor_bytes + half_slack
        lengths = bundles.count.astype(np.int64) + self.depth - 1
        is_candidate = np.zeros(len(lengths), bool)
        for offset in (
            bundles.anchor.astype(np.int64) - shift for shift in (0, half_slack)
        ):
            rows = np.flatnonzero(
                ~bundles.repeated & (offset >= 0) & (offset + depth <= lengths)
            )
            starts = self._row_starts(rows) + offset[rows]
            indices, group_ids = group_equal_prefixes(
                bundles.text.ravel(), starts, depth
            )
            doc_ids = bundles.doc_id[rows[indices]]
            min_ids, max_ids = (
                _reduce_per_group(ufunc, doc_ids, group_ids)
                for ufunc in (np.minimum, np.maximum)
            )
            is_candidate[rows[indices[min_ids != max_ids]]] = True
        return np.flatnonzero(is_candidate)

    def _anchor_offsets(self, data: np.ndarray, n_windows: int) -> np.ndarray:
        """Return the anchor's offset within each window, breaking ties by leftmost position."""
        offsets = np.empty(n_windows, np.uint8)
        for start in range(0, n_windows, _POSITION_BATCH_SIZE):
            n = min(_POSITION_BATCH_SIZE, n_windows - start)
            positions = np.arange(n + self.slack, dtype=np.uint64)
            hashes = _hash_substrings(
                data[start:], slice(len(positions)), self.anchor_bytes
            )
            minima = (hashes & ~_POSITION_MASK) | positions
            covered = 1
            while covered <= self.slack:
                step = min(covered, self.slack + 1 - covered)
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            offsets[start : start + n] = (minima & _POSITION_MASK) - positions[:n]
        return offsets

    def _rows(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        prefix_masks = np.tri(self.row_bytes, k=-1, dtype=np.uint8)
        rows = sliding_window_view(data, self.row_bytes)[starts]
        rows *= prefix_masks.take(counts.astype(np.intp) + self.depth - 1, axis=0)
        return rows

    def _row_starts(self, rows: np.ndarray) -> np.ndarray:
        return rows * self.row_bytes


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a multiply-xorshift mix to unsigned 64-bit integers."""
    values = values * _ODD_MULTIPLIER
    return values ^ (values >> 32)


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def _hash_substrings(
    data: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    words = _sliding_uint64_view(data)
    hashes = _ODD_MULTIPLIER
    for offset in range(0, length, 8):
        hashes = mix_bits(
            hashes + (words[offset:][starts] << 8 * max(offset + 8 - length, 0))
        )
    return hashes


def _reduce_per_group(
    ufunc: np.ufunc, values: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Return the group minimum or maximum for each value; group IDs must count up from 0."""
    return ufunc.reduceat(values, np.flatnonzero(np.diff(group_ids, prepend=-1)))[
        group_ids
    ]
