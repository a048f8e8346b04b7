"""Shingling, MinHash LSH bands and odd sketches for near-duplicate detection.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap for each MinHash sample.
Samples shared by two sets cancel in the XOR of their bitmaps, so its population count reflects only
the samples that differ. The estimate is more precise for more similar sets.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, exp, log, sqrt

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from duewatch.llm.linking import LinkPredicate

ROWS_PER_BAND = 6
SKETCH_BITS = 512

# Probability that a pair exactly at the threshold shares no band. Far lower for more similar pairs.
BAND_MISS_PROBABILITY = 1e-6

# Reject a pair only if its sketch distance is this many standard deviations above the expectation.
SKETCH_MARGIN = 5

_SHINGLE_BATCH_SIZE = 512
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Links texts whose word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words yields a single shingle containing all of them.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.5 <= self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be from 0.5 to 1."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold's numerator and denominator, for exact integer comparisons."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    @property
    def n_bands(self) -> int:
        per_band_miss_probability = max(
            1 - self.threshold**ROWS_PER_BAND, BAND_MISS_PROBABILITY
        )
        return ceil(log(BAND_MISS_PROBABILITY) / log(per_band_miss_probability))

    @property
    def max_differing_bits(self) -> float:
        """The maximum plausible Hamming distance between sketches of a pair at the threshold."""
        n_samples = self.n_bands * ROWS_PER_BAND
        expected_flips = 2 * n_samples * (1 - self.threshold)
        decay = exp(-2 * expected_flips / SKETCH_BITS)
        sampling_variance = decay**2 * 2 * expected_flips * self.threshold
        collision_variance = (
            SKETCH_BITS / 4 * (1 - decay**2) - expected_flips * decay**2
        )
        expected_distance = SKETCH_BITS / 2 * (1 - decay)
        return expected_distance + SKETCH_MARGIN * sqrt(
            sampling_variance + collision_variance
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles of a text as sorted 64-bit hashes."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.sort(
            _combine_hashes(
                [
                    word_hashes[i : len(word_hashes) - width + 1 + i]
                    for i in range(width)
                ]
            )
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def sketcher(self) -> Callable[[bytes], tuple[int, bytes, bytes, np.ndarray]]:
        """Return a function mapping text to its shingle count, digest, odd sketch and band keys."""
        n_samples = self.n_bands * ROWS_PER_BAND
        sample_prefixes = np.arange(n_samples, dtype=np.uint64) << 32
        permutations = np.array(
            [xxh3_64_intdigest(b"", seed) % 2**32 | 1 for seed in range(n_samples)],
            np.uint32,
        )

        def compute_sketch(text: bytes) -> tuple[int, bytes, bytes, np.ndarray]:
            shingles = self.shingles(text)
            hashes32 = shingles.astype(np.uint32) | 1
            min_hashes = np.full(n_samples, 2**32 - 1, np.uint32)
            for start in range(0, len(hashes32), _SHINGLE_BATCH_SIZE):
                permuted = (
                    hashes32[start : start + _SHINGLE_BATCH_SIZE, None] * permutations
                )
                np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
            samples = _mix_hashes(_mix_hashes(sample_prefixes | min_hashes))
            flip_counts = np.bincount(
                (samples % SKETCH_BITS).astype(np.intp), minlength=SKETCH_BITS
            )
            band_keys = samples.reshape(-1, ROWS_PER_BAND).sum(axis=1).view(np.int64)
            bitmap = np.packbits(flip_counts % 2).tobytes()
            return len(shingles), xxh3_128_digest(shingles.tobytes()), bitmap, band_keys

        return compute_sketch

    def by_sketches(self, sketches: Sequence[bytes]) -> LinkPredicate:
        """Return a predicate that selects candidate pairs by their sketches' Hamming distance."""
        bitmaps = np.frombuffer(b"".join(sketches), np.uint64).reshape(
            len(sketches), -1
        )
        max_distance = self.max_differing_bits
        return (
            lambda idx, candidates: _popcount(bitmaps[candidates] ^ bitmaps[idx])
            <= max_distance
        )

    def by_full_sets(self, texts: Sequence[bytes]) -> LinkPredicate:
        """Return a predicate that checks exact Jaccard similarity using shared-shingle bitmaps."""
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, shingle_ids, doc_freq = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = (doc_freq > 1)[shingle_ids]
        text_idx = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
        bit_idx = np.cumsum(doc_freq > 1, dtype=np.uint64)[shingle_ids[is_shared]]
        bitmaps = np.zeros(
            (len(shingle_sets), int(bit_idx.max(initial=0)) // 64 + 1), np.uint64
        )
        np.add.at(bitmaps, (text_idx, bit_idx // 64), 1 << (bit_idx % 64))
        numerator, denominator = self.ratio

        def is_linked(idx: int, candidates: np.ndarray) -> np.ndarray:
            intersection = _popcount(bitmaps[candidates] & bitmaps[idx])
            union = sizes[idx] + sizes[candidates] - intersection
            return (intersection > 0) & (
                denominator * intersection >= numerator * union
            )

        return is_linked


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _ODD_MULTIPLIER
    return hashes ^ (hashes >> 32)


def _combine_hashes(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Combine the columns element-wise into one order-sensitive hash per position."""
    hashes = _mix_hashes(columns[0])
    for column in columns[1:]:
        hashes = _mix_hashes(hashes + column)
    return hashes
