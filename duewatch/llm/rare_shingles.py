"""Prefix filtering on the rarest shingles, with no false negatives (Xiao et al., 2008).

Rank each set's shingles by descending frequency. If two sets share n shingles, the rarest of those
has a rank of at least n in both. For a match at threshold t, n is at least t times the size of the
larger set and 2t / (1 + t) times the size of the smaller. Only the rarest shingles of each set (its
prefix) therefore need to be joined, and a passage common to all texts produces no candidates unless
it makes up nearly all of one text.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, explode, xxhash64

from duewatch.llm.batches import slice_batches, values
from duewatch.llm.frames import stage
from duewatch.llm.minhash import Similarity
from duewatch.operators.skew import Lookup

_SHINGLE_SET_SCHEMA = "doc_id bigint, version bigint, shingles array<bigint>"


def find_candidate_links(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return candidate links (``doc_id``, ``root``) that connect every near-duplicate pair.

    The result may include false positives. Texts must be binary. The cost is linear in the number
    of shingles, regardless of how many texts share one. A text with no words has no links, and
    different texts with the same id are ranked separately.
    """
    versioned_texts = texts.select("doc_id", xxhash64("text").alias("version"), "text")
    shingles = versioned_texts.mapInArrow(
        partial(_compute_shingle_sets, similarity), _SHINGLE_SET_SCHEMA
    ).select(
        "doc_id",
        "version",
        F.size("shingles").cast("bigint").alias("size"),
        explode("shingles").alias("shingle"),
    )
    # Skip shingles that occur only once: they would rank last and cannot match another text.
    shingle_counts = Lookup.derived(
        shingles.groupBy("shingle").count().filter("count > 1"), ["shingle"]
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        desc("count"), "shingle"
    )
    (numerator, denominator), rank, size = similarity.ratio, col("rank"), col("size")
    prefix_shingles = stage(
        shingle_counts.attach_to(shingles, "inner")
        .withColumn("rank", dense_rank().over(frequency_window).cast("bigint"))
        .filter(denominator * rank >= numerator * size)
        .select(
            "doc_id",
            "shingle",
            ((denominator + numerator) * rank >= 2 * numerator * size).alias("rarest"),
        )
    )
    roots = (
        prefix_shingles.filter("rarest")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("root"))
    )
    matches = Lookup.derived(roots, ["shingle"]).attach_to(prefix_shingles, "inner")
    return stage(matches.filter("doc_id != root").select("doc_id", "root").distinct())


def _compute_shingle_sets(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingle_sets = [
            similarity.shingles(text).view("int64") for text in values(batch["text"])
        ]
        yield batch.drop_columns("text").append_column(
            "shingles", pa.array(shingle_sets)
        )
