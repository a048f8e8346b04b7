"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), stored as DataFrames.

A word's key is its 64-bit hash. A longer n-gram's key combines the keys of its context (the n-gram
without its last word) and its suffix (the n-gram without its first word).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    log10,
    xxhash64,
)
from xxhash import xxh64_intdigest

from duewatch.llm.bloom import BLOCK_SHIFT, LANE_INDEX_BITS, LANES, BloomFilter
from duewatch.llm.frames import stage

# Pseudo-count for smoothing a context's distribution toward that of its suffix.
PRIOR_WEIGHT = 10.0

_MIN_PROBABILITY_MASS = 1e-15

# Matches the seed of Spark's xxhash64, so word keys are identical in Python and Spark.
_SPARK_SEED = 42


def word_keys(words: Sequence[bytes]) -> np.ndarray:
    hashes = map(xxh64_intdigest, words, repeat(_SPARK_SEED))
    return np.fromiter(hashes, np.uint64, len(words)).view(np.int64)


def ngram_keys(context_keys: np.ndarray, suffix_keys: np.ndarray) -> np.ndarray:
    mixed = context_keys.view(np.uint64) * 0x9E3779B97F4A7C15 + suffix_keys.view(
        np.uint64
    )
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return (mixed ^ mixed >> 31).view(np.int64)


def iter_ngram_keys(keys: np.ndarray, max_order: int) -> Iterator[np.ndarray]:
    """Given word keys, yield the keys of n-grams ending at each word, for n up to ``max_order``."""
    yield keys
    for _ in range(max_order - 1):
        keys = ngram_keys(np.roll(keys, 1), keys)
        yield keys


@dataclass(frozen=True)
class KeyFilter:
    """A NumPy-backed Bloom filter over a DataFrame's ``key`` column, for use in Python tasks."""

    lanes: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "KeyFilter":
        bloom = BloomFilter.of(df, col("key"))
        blocks = bloom.blocks.toArrow()
        lanes = np.zeros((len(LANES), bloom.n_blocks), np.int32)
        lanes[:, blocks["block"].to_numpy()] = [
            blocks[lane].to_numpy() for lane in LANES
        ]
        return cls(lanes)

    def screen(self, keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the subset of ``positions`` whose keys may be in the filter."""
        hashes = keys[positions].view(np.uint64)
        blocks = ((hashes >> BLOCK_SHIFT) % self.lanes.shape[1]).astype(np.intp)
        hits = np.ones(len(positions), np.int32)
        for lane_idx, lane in enumerate(self.lanes):
            bits = (hashes >> lane_idx * LANE_INDEX_BITS).astype(
                np.int32
            ) & 2**LANE_INDEX_BITS - 1
            hits &= lane.take(blocks) >> bits
            if 2 * np.count_nonzero(hits) < len(hits):
                idx = np.flatnonzero(hits == 1)
                positions = positions[idx]
                hashes = hashes[idx]
                blocks = blocks[idx]
                hits = hits[idx]
        return positions[hits == 1]


def build_root_level(word_counts: DataFrame, probability: Column) -> DataFrame:
    """Build the unigram level, which has no context, from word counts."""
    return word_counts.select(
        xxhash64("word").alias("key"),
        "count",
        probability.alias("own"),
        array(xxhash64("word")).alias("suffixes"),
        lit(None).cast("bigint").alias("context"),
        lit(None).cast("bigint").alias("context_count"),
        lit(None).cast("double").alias("inherited"),
    )


def build_next_level(prev_level: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Smooth n-grams (``key``, ``context``, ``suffix``, ``count``) using the previous level.

    ``own`` is the probability of an n-gram's last word given its context, and ``inherited`` is its
    probability given the context's suffix. ``suffixes`` holds the keys of the n-gram and all of
    its suffixes.
    """
    contexts = prev_level.select(
        col("key").alias("context"), col("count").alias("context_count")
    )
    suffixes = prev_level.select(
        col("key").alias("suffix"), col("own").alias("inherited"), "suffixes"
    )
    smoothed_count = col("count") + PRIOR_WEIGHT * col("inherited")
    return (
        ngrams.join(contexts, "context")
        .join(suffixes, "suffix")
        .select(
            "key",
            "count",
            (smoothed_count / (col("context_count") + PRIOR_WEIGHT)).alias("own"),
            array_append("suffixes", col("key")).alias("suffixes"),
            "context",
            "context_count",
            "inherited",
        )
    )


def prune_contexts(ngrams: DataFrame, min_divergence: float) -> DataFrame:
    """Return ``context``, ``context_count`` and ``escape_gain`` for retained contexts of any level.

    The probability mass not assigned to a context's frequent words is distributed over all other
    words in proportion to its suffix's distribution. A context is retained if its count times its
    Kullback-Leibler divergence from its suffix exceeds ``min_divergence`` per frequent word, or if
    it is a suffix of a retained context.
    """
    prob = col("own")
    suffix_prob = col("inherited")
    remaining_mass = greatest(1 - F.sum(prob), lit(_MIN_PROBABILITY_MASS))
    backoff_weight = remaining_mass / greatest(
        1 - F.sum(suffix_prob), lit(_MIN_PROBABILITY_MASS)
    )
    divergence = F.sum(prob * log(prob / suffix_prob)) + remaining_mass * log(
        backoff_weight
    )
    exceeds_threshold = col("context_count") * divergence > min_divergence * count("*")
    context_stats = stage(
        ngrams.filter(isnotnull("context"))
        .groupBy("context", "context_count")
        .agg(
            log10(backoff_weight).alias("escape_gain"),
            exceeds_threshold.alias("passed"),
        )
    )
    passing_keys = context_stats.filter("passed").select(col("context").alias("key"))
    retained = ngrams.join(passing_keys, "key", "left_semi").select(
        explode("suffixes").alias("context")
    )
    return context_stats.join(stage(retained.distinct()), "context", "left_semi").drop(
        "passed"
    )


def compute_ngram_gains(ngrams: DataFrame, contexts: DataFrame) -> DataFrame:
    """Return ``key``, ``count`` and ``gain`` for the n-grams that contribute to a log10 score.

    A retained context adds its escape gain (log10 backoff weight), which is replaced by the next
    word's own gain if that word is frequent. All suffixes of a retained context are also retained,
    so summing the gains over all n-gram orders gives the result for the longest match.
    """
    net_gain = log10(col("own") / col("inherited")) - col("escape_gain")
    return (
        ngrams.join(contexts, "context")
        .select("key", "count", net_gain.alias("gain"))
        .union(contexts.select("context", "context_count", "escape_gain"))
        .groupBy("key", "count")
        .agg(F.sum("gain").alias("gain"))
    )
