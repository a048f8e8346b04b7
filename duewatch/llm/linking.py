"""Connected components within groups of any size, without materializing all pairs.

Each group is split into blocks, and a task processes a tile of at most two blocks, emitting at most
one link per member. Large groups are linked in two steps:

1. Compare every block with block 0, a sample of the group. Members connected to the sample's
   largest component are matched (``settled``): they are connected regardless of any other links.
2. Compare the blocks of unmatched (``stray``) members with every block.

This preserves all connections and runs in linear time for a large group of near-duplicates.
Step 2 would take quadratic time for oversized groups, those with many unmatched blocks, so the
caller can supply a fallback for them through ``link_crowds``.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from duewatch.llm.batches import values
from duewatch.llm.frames import stage

# Takes the indices of a member and its candidates in a tile; returns a mask of linked candidates.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]
Linker = Callable[[Sequence[bytes]], LinkPredicate]

# With at most this many unmatched blocks, step 2 costs a small multiple of the group size.
MAX_UNMATCHED_BLOCKS = 16

_LINK_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("group", "doc_id", "weight", "root")]
    + [("stray", pa.bool_())]
)


def spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    linker: Linker,
    block_weight: int,
    link_crowds: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return links (``doc_id``, ``root``) that span the connected components within each group.

    ``members`` has ``group``, ``doc_id`` and ``weight`` columns, and each block has a total weight
    of about ``block_weight``. ``linker`` receives the binary ``payload`` of each ``doc_id`` in a
    tile. ``link_crowds`` receives all members of oversized groups, if any, and returns their links.
    """

    def count_blocks(condition: Column) -> Column:
        total_weight = F.sum(when(condition, col("weight")))
        return least(ceil(total_weight / block_weight), count_if(condition))

    def assign_block(n_blocks_col: str) -> Column:
        return pmod(xxhash64("group", "doc_id"), col(n_blocks_col))

    def compare_blocks(
        assignments: DataFrame, n_partners: Column, is_sample_pass: bool
    ) -> DataFrame:
        partner = explode(sequence(lit(0), n_partners - 1))
        tile_cols = ["group", "low", "high"]
        return stage(
            assignments.join(payloads, "doc_id")
            .withColumn("partner", partner)
            .withColumn("low", least("block", "partner"))
            .withColumn("high", greatest("block", "partner"))
            .withColumn("sampled", col("blocks") > 1 if is_sample_pass else lit(False))
            .select(*tile_cols, "sampled", "block", "doc_id", "weight", "payload")
            .repartition(*tile_cols)
            .sortWithinPartitions(*tile_cols, "block", "doc_id", "payload")
            .mapInArrow(
                partial(_link_tiles, linker), from_arrow_schema(_LINK_RESULT_SCHEMA)
            )
        )

    group_sizes = members.groupBy("group").agg(
        count("*").alias("members"), count_blocks(lit(True)).alias("blocks")
    )
    group_sizes = stage(group_sizes.where("members > 1"))
    assignments = members.join(group_sizes, "group").withColumn(
        "block", assign_block("blocks")
    )
    sample_results = compare_blocks(
        assignments, when(col("block") == 0, col("blocks")).otherwise(1), True
    )

    is_unmatched = col("stray")
    links = sample_results.select("doc_id", "root")
    if not sample_results.where(is_unmatched).isEmpty():
        classified = sample_results.where(is_unmatched.isNotNull())
        group_sizes = stage(
            classified.groupBy("group").agg(
                count_blocks(is_unmatched).alias("strays"),
                count_blocks(~is_unmatched).alias("settled"),
            )
        )
        is_oversized = col("strays") > MAX_UNMATCHED_BLOCKS
        if link_crowds and not group_sizes.where(is_oversized).isEmpty():
            oversized_groups = classified.join(
                group_sizes.where(is_oversized), "group", "left_semi"
            )
            links = links.union(
                link_crowds(oversized_groups.select("group", "doc_id", "weight"))
            )
            group_sizes = group_sizes.where(~is_oversized)
        block = when(is_unmatched, assign_block("strays")).otherwise(
            col("strays") + assign_block("settled")
        )
        assignments = classified.join(
            group_sizes.where("strays > 0"), "group"
        ).withColumn("block", block)
        n_partners = col("strays") + when(is_unmatched, col("settled")).otherwise(0)
        links = links.union(
            compare_blocks(assignments, n_partners, False).select("doc_id", "root")
        )
    return stage(links.where("doc_id != root").distinct())


def _link_tiles(
    linker: Linker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        zip(*map(values, batch.columns), strict=True) for batch in batches
    )
    tiles = groupby(rows, lambda row: row[:4])
    results = chain.from_iterable(
        _link_tile(linker, *key, list(tile)) for key, tile in tiles
    )
    for chunk in batched(results, 50_000):
        yield pa.record_batch(
            list(zip(*chunk, strict=True)), schema=_LINK_RESULT_SCHEMA
        )


def _link_tile(
    linker: Linker,
    group: int,
    low_block: int,
    high_block: int,
    is_sampled: bool,
    rows: list[tuple],
) -> Iterator[tuple]:
    *_, blocks, doc_ids, weights, payloads = zip(*rows, strict=True)
    is_linked = linker(payloads)
    roots = _find_component_roots(len(rows), is_linked)
    if not is_sampled:
        for member, root in enumerate(roots):
            if member != root:
                yield group, doc_ids[member], None, doc_ids[root], None
        return

    # Sample rows come first, in the same order in every tile, so all tiles select the same largest
    # component.
    sample_roots = _find_component_roots(blocks.count(low_block), is_linked)
    main_root = np.bincount(sample_roots).argmax() if sample_roots else None
    for member, root in enumerate(roots):
        if blocks[member] == high_block:
            is_unmatched = main_root is None or root != roots[main_root]
            yield group, doc_ids[member], weights[member], doc_ids[
                root if is_unmatched else main_root
            ], is_unmatched


def _find_component_roots(n_members: int, is_linked: LinkPredicate) -> list[int]:
    """Return the lowest index in each member's component. Visited members are not retested."""
    roots = list(range(n_members))
    unvisited = np.arange(n_members)
    while len(unvisited) > 1:
        root, unvisited = int(unvisited[0]), unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbor = is_linked(frontier.pop(), unvisited)
            for member in unvisited[is_neighbor].tolist():
                roots[member] = root
                frontier.append(member)
            unvisited = unvisited[~is_neighbor]
    return roots
