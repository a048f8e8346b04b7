"""Deduplication for tables in which most rows are unique."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from duewatch.operators.skew import get_broadcast_limit
from duewatch.sources.scratch import materialize

# Size of one 64-bit Bloom filter word and its index in a broadcast hash table.
BYTES_PER_WORD = 64

# These settings give a false positive rate of about 1%.
HASHES_PER_WORD = 4
BITS_PER_HASH = 3

# A transform that emits at most one row per input row and preserves its key.
RowTransform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return the input as is (identity transform)."""
    return rows


def deduplicate_rows(
    rows: DataFrame, key: Sequence[str], transform: RowTransform = unchanged
) -> DataFrame:
    """Return the same rows as ``transform(rows).distinct()``, keeping differing rows of a key.

    Shuffles only the key hashes and the rows that match a Bloom filter of duplicate hashes. Other
    rows skip the shuffle, at the cost of reading the input three times. ``transform`` processes
    each row only once, so put expensive work there. The filter is capped at the broadcast limit;
    beyond that its false positive rate rises, but it never misses a duplicate.
    """
    max_words = get_broadcast_limit(rows.sparkSession) // BYTES_PER_WORD
    if max_words < 1:
        return transform(rows).distinct()
    key_hash = xxhash64(*key)
    counts = rows.groupBy(key_hash.alias("_repeated")).count()
    duplicate_hashes = materialize(counts.filter(col("count") > 1).select("_repeated"))
    n_words = lit(min(duplicate_hashes.count() // HASHES_PER_WORD + 1, max_words))
    by_word = duplicate_hashes.groupBy(pmod("_repeated", n_words).alias("_word"))
    bloom_df = materialize(
        by_word.agg(bit_or(_bloom_mask(col("_repeated"))).alias("_marks"))
    )

    missing_bits = _bloom_mask(key_hash).bitwiseAND(bitwise_not("_marks"))
    is_match = (pmod(key_hash, n_words) == col("_word")) & (missing_bits == 0)
    unique_df, candidates_df = (
        transform(rows.join(broadcast(bloom_df), is_match, how))
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(candidates_df.distinct())


def _bloom_mask(key_hash: Column) -> Column:
    """Return a hash's bit mask within its word, using six high-order bits per bit position."""
    positions = (
        shiftright(key_hash, 58 - 6 * i).bitwiseAND(63) for i in range(BITS_PER_HASH)
    )
    one = lit(1).cast("bigint")
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
