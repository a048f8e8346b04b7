"""Near-duplicate detection with MinHash LSH, odd-sketch filtering and exact verification.

1. Texts with identical shingle sets are deduplicated, keeping the smallest id.
2. Sets that share an LSH band are compared by their 64-byte odd sketches. The connected components
   are candidate clusters: they contain every true match, and exclude texts that only share some
   boilerplate.
3. Only texts in candidate clusters are shuffled again, to verify matches on full shingle sets.

Many texts that mostly consist of the same passage, without being near duplicates, form an oversized
group. Its members are not compared pairwise: they become one candidate cluster, which is then split
by prefix filtering on their rarest shingles.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, octet_length

from duewatch.llm.batches import slice_batches, values
from duewatch.llm.components import connected_components
from duewatch.llm.frames import select_text_bytes, temp_column_name, stage, total
from duewatch.llm.linking import spanning_links
from duewatch.llm.minhash import Similarity
from duewatch.llm.rare_shingles import find_candidate_links

# Block size is the total candidate text size per shuffle partition, clamped to these bounds.
MIN_BLOCK_BYTES = 2**18
MAX_BLOCK_BYTES = 2**21

# Per-member overhead added to the text size. Caps a block at roughly a thousand members.
MEMBER_BYTES = 2**11

_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, sketch binary, bands array<bigint>"


def near_duplicate_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the document's connected component, and identifies the
    document that is kept. The similarity threshold is inclusive.

    A text that is null or has no words has no shingles and matches nothing. Texts are never
    truncated. Rows with a null id cannot be matched and are excluded. Rows that share an id are
    aggregated into one, with the maximum shingle count and the minimum component id.
    """
    return _find_duplicate_clusters(docs, similarity, block_bytes).drop("n_rows")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each cluster.

    Rows with a null id or no words belong to no cluster and are kept. Rows with the same id and
    text are deduplicated; only texts with duplicate or null ids are shuffled for that step.
    """
    id_col = temp_column_name()
    clusters = _find_duplicate_clusters(
        docs, similarity, MAX_BLOCK_BYTES
    ).withColumnRenamed("doc_id", id_col)
    affected_ids = stage(
        clusters.filter(~col("kept") | (col("n_rows") > 1)).select(id_col, "kept")
    )
    same_id = col("doc_id") == col(id_col)
    has_id = col("doc_id").isNotNull()
    unaffected_docs = docs.filter(has_id).join(affected_ids, same_id, "left_anti")
    duplicate_id_docs = docs.join(
        stage(affected_ids.filter("kept")), same_id, "left_semi"
    )
    return unaffected_docs.union(
        duplicate_id_docs.union(docs.filter(~has_id)).dropDuplicates(["doc_id", "text"])
    )


def _find_duplicate_clusters(
    docs: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return the cluster assignment for each id, with its input row count as ``n_rows``."""
    texts = select_text_bytes(docs).filter(col("doc_id").isNotNull())
    sketches = stage(
        texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
    )
    canonical_ids = stage(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    distinct_sketches = sketches.join(canonical_ids, ["doc_id", "digest"], "left_semi")
    candidates = _find_candidate_clusters(distinct_sketches, similarity, block_bytes)
    components = _verify_candidate_clusters(candidates, texts, similarity, block_bytes)
    return (
        sketches.join(canonical_ids.toDF("digest", "original"), "digest", "left")
        .withColumn("original", coalesce("original", "doc_id"))
        .join(components.toDF("original", "component_id"), "original", "left")
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(coalesce("component_id", "original")).alias("component_id"),
            count("*").alias("n_rows"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def _compute_sketches(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    compute_sketch = similarity.sketcher()
    names = ["doc_id", "n_shingles", "digest", "sketch", "bands"]
    for batch in slice_batches(batches, "text"):
        columns = zip(*map(compute_sketch, values(batch["text"])), strict=True)
        yield pa.record_batch([batch["doc_id"], *map(pa.array, columns)], names=names)


def _find_candidate_clusters(
    sketches: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return the connected components of pairs that share a band and have similar sketches."""
    weight = lit(MEMBER_BYTES).alias("weight")
    buckets = sketches.select(explode("bands").alias("group"), "doc_id", weight)
    payloads = sketches.select("doc_id", col("sketch").alias("payload"))
    links = spanning_links(
        buckets, payloads, similarity.by_sketches, block_bytes, _link_to_group_root
    )
    return connected_components(links)


def _link_to_group_root(members: DataFrame) -> DataFrame:
    """Link every member to the smallest ``doc_id`` in its group."""
    roots = stage(members.groupBy("group").agg(F.min("doc_id").alias("root")))
    return members.join(roots, "group").select("doc_id", "root")


def _verify_candidate_clusters(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return the connected components of candidate pairs whose full shingle sets are similar."""
    members = stage(
        texts.join(candidates, "doc_id").select(
            col("component_id").alias("group"),
            "doc_id",
            (octet_length("text").cast("bigint") + MEMBER_BYTES).alias("weight"),
            col("text").alias("payload"),
        )
    )
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_bytes = max(
        total(members, col("weight")) // n_partitions, MIN_BLOCK_BYTES
    )
    payloads = members.select("doc_id", "payload")
    find_verified_links = partial(
        spanning_links,
        payloads=payloads,
        linker=similarity.by_full_sets,
        block_weight=min(partition_bytes, block_bytes),
    )

    def link_oversized_groups(oversized_groups: DataFrame) -> DataFrame:
        group_texts = payloads.join(oversized_groups, "doc_id", "left_semi").toDF(
            "doc_id", "text"
        )
        subgroups = connected_components(
            find_candidate_links(group_texts, similarity)
        ).toDF("doc_id", "group")
        return find_verified_links(
            stage(oversized_groups.drop("group").join(subgroups, "doc_id").distinct())
        )

    links = find_verified_links(
        members.drop("payload").distinct(), link_crowds=link_oversized_groups
    )
    return connected_components(links)
