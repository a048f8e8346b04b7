"""Skew-aware joins that broadcast based on measured size and salt hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from duewatch.sources.scratch import materialize

BROADCAST_BYTES_CONF = "spark.duewatch.broadcastBytes"
HOT_KEY_ROWS_CONF = "spark.duewatch.hotKeyRows"

# Keys beyond this limit get no skew handling; each has under 1/MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 10_000

# Salts are hash-partitioned, so several per partition are needed for an even distribution.
SALTS_PER_PARTITION = 16

# Spark's minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


class DuplicateKeyError(ValueError):
    """Raised when a lookup has a duplicate join key, which would cause join fan-out."""


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 * 2**20)))


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys above the hot key threshold, nulls included, as a _key struct and _rows count."""
    threshold = int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, "20000"))
    counts = df.groupBy(*key).count().filter(col("count") > threshold)
    top_keys = counts.orderBy(desc("count")).limit(MAX_HOT_KEYS)
    return materialize(
        top_keys.select(struct(*key).alias("_key"), col("count").alias("_rows"))
    )


def split_by_hot_keys(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular-key rows and hot-key rows; the latter is None if there are no hot keys."""
    hot_keys = find_hot_keys(df, key)
    if hot_keys.isEmpty():
        return df, None
    hot_keys = broadcast(hot_keys)
    join_condition = struct(*key) == col("_key")
    return df.join(hot_keys, join_condition, "left_anti"), df.join(
        hot_keys, join_condition, "left_semi"
    )


def ensure_parallelism(df: DataFrame, *partition_cols: Column) -> DataFrame:
    """Repartition an input with too few partitions across all cores before expensive per-row work.

    Large inputs already have enough splits and are returned without a shuffle. The size estimate is
    checked first, because getting a view's partition count would trigger its shuffles.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if (
        estimated_bytes > n_cores * MIN_SPLIT_BYTES
        or 2 * df.rdd.getNumPartitions() > n_cores
    ):
        return df
    return df.repartition(n_cores, *partition_cols)


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join, with its join key and measured size."""

    rows: DataFrame
    key: tuple[str, ...]
    size_bytes: int

    @classmethod
    def checked(cls, df: DataFrame, key: Sequence[str], name: str) -> "Lookup":
        """Build a lookup from external data, measuring its size and raising on duplicate keys."""
        key_stats = df.groupBy(*key).agg(
            count("*").alias("_rows"), F.sum(_estimate_row_bytes(df)).alias("_bytes")
        )
        duplicate_key = when(col("_rows") > 1, struct(*key))
        ((size_bytes, duplicate),) = key_stats.agg(
            F.sum("_bytes"), F.min(duplicate_key)
        ).collect()
        if duplicate is not None:
            raise DuplicateKeyError(
                f"{name} has more than one row for {duplicate.asDict()}"
            )
        return cls(df, tuple(key), size_bytes or 0)

    @classmethod
    def derived(cls, df: DataFrame, key: Sequence[str]) -> "Lookup":
        """Build a lookup from an intermediate result, materializing it and measuring its size."""
        df = materialize(df)
        ((size_bytes,),) = df.agg(F.sum(_estimate_row_bytes(df))).collect()
        return cls(df, tuple(key), size_bytes or 0)

    def attach_to(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Add the lookup's columns to the facts with a ``left`` or ``inner`` join.

        A lookup within the broadcast limit is broadcast, which avoids shuffling the facts.
        Otherwise both sides are shuffled, with hot keys salted across all partitions.
        """
        if self.size_bytes <= get_broadcast_limit(facts.sparkSession):
            return facts.join(broadcast(self.rows), list(self.key), how)
        return _salted_join(facts, self.rows, self.key, how)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a broadcast hash table, erring on the high side."""
    var_width_cols = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    )
    lengths = (
        zeroifnull(octet_length(col(name).cast("string"))) for name in var_width_cols
    )
    return sum(lengths, lit(32 + 16 * len(df.columns)).cast("bigint"))


def _salted_join(
    facts: DataFrame, lookup: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on key and salt. Hot keys get salts in proportion to their row count; others get one."""
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = find_hot_keys(facts, key)
    fraction = col("_rows") / hot_keys.agg(F.sum("_rows")).scalar()
    n_hot_salts = least(
        "_rows", ceil(fraction * n_partitions * SALTS_PER_PARTITION)
    ).cast("int")
    hot_keys = broadcast(hot_keys.select("_key", n_hot_salts.alias("_salts")))
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        tagged_df = df.join(hot_keys, struct(*key) == col("_key"), "left")
        return tagged_df.withColumn("_salt", salt).drop("_key", "_salts")

    # Hashing the partition ID spreads exact duplicates and, unlike rand(), is stable on task retry.
    row_salt = pmod(F.hash(spark_partition_id(), *facts.columns), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    joined_df = add_salt(facts, row_salt).join(
        add_salt(lookup, all_salts), [*key, "_salt"], how
    )
    return joined_df.drop("_salt")
