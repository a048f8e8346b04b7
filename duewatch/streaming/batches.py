"""Shared streaming utilities: micro-batch execution and table-backed state across batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, isnull, lit, log2, size, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from duewatch.functions.values import all_of, any_of
from duewatch.operators.latest import earliest_per_key, latest_per_key
from duewatch.operators.skew import Lookup
from duewatch.sources.scratch import materialize
from duewatch.sources.tables import BATCH, Table
from duewatch.sources.warehouse import Warehouse

# String keys that share a prefix of this length are looked up as a single range.
MAX_KEY_PREFIX_LENGTH = 64


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    batch_fn: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` per micro-batch and checkpoints to the warehouse."""
    checkpoint_dir = f"{warehouse.root}/streams/{name}"
    return stream.writeStream.foreachBatch(batch_fn).option(
        "checkpointLocation", checkpoint_dir
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within the context; lost partitions are recomputed."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, in as many micro-batches as needed, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def has_earlier_batches(warehouse: Warehouse, table: Table, batch_id: int) -> bool:
    """Return whether any batch before ``batch_id`` wrote to the table."""
    return any(written_id < batch_id for written_id in warehouse.batches(table))


def read_earlier_batches(
    warehouse: Warehouse, table: Table, batch_id: int
) -> DataFrame | None:
    """Read the rows written by batches before ``batch_id``, or return None if there were none."""
    if not has_earlier_batches(warehouse, table, batch_id):
        return None
    return warehouse.read(table).filter(col(BATCH) < batch_id)


def prune_by_range(
    history_df: DataFrame, batch: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Filter history to rows where each of ``columns`` is null or in the batch's min/max range.

    IDs and timestamps mostly increase with arrival order, so file statistics let the scan skip
    most old files instead of reading the full history for every batch.
    """
    # Collect the bounds as strings, because Python would convert timestamps to the local time zone.
    bound_exprs = (
        array(F.min(name), F.max(name)).cast("array<string>") for name in columns
    )
    ranges = batch.agg(*bound_exprs).first()
    dtypes = dict(batch.dtypes)
    return history_df.filter(
        all_of(
            col(name).between(*(lit(b).cast(dtypes[name]) for b in bounds))
            | isnull(name)
            for name, bounds in zip(columns, ranges)
        )
    )


def prune_by_serial_ranges(
    history_df: DataFrame, batch: DataFrame, id_col: str
) -> DataFrame:
    """Filter history to rows that could share a serial ID with the batch.

    The batch's IDs are bucketed by the log2 of their lag behind its maximum ID. This yields at most
    65 ranges, and a late-arriving ID adds a narrow range instead of widening one over all history.
    """
    serial_id = col(id_col)
    max_id = batch.agg(F.max(id_col)).first()[0]
    lag_bucket = floor(log2(lit(max_id).cast("double") - serial_id + 1))
    ranges = batch.groupBy(lag_bucket).agg(F.min(id_col), F.max(id_col)).collect()
    return history_df.filter(
        any_of([lit(False), *(serial_id.between(*bounds) for _, *bounds in ranges)])
    )


def prune_by_key_ranges(
    history_df: DataFrame, batch: DataFrame, key_col: str
) -> DataFrame:
    """Filter history to rows whose string key is null or could match a key in the batch.

    The batch's keys are bucketed by the length of their common prefix with its maximum key. This
    yields at most one range per prefix length, so an old ID adds a narrow range instead of
    widening one over all history.
    """
    key = col(key_col)
    max_key = batch.agg(F.max(key_col)).first()[0] or ""
    lengths = range(min(len(max_key), MAX_KEY_PREFIX_LENGTH) + 1)
    prefixes = lit([max_key[:length] for length in lengths])
    prefix_bucket = size(F.filter(prefixes, lambda prefix: key.startswith(prefix)))
    ranges = (
        batch.filter(key.isNotNull())
        .groupBy(prefix_bucket)
        .agg(F.min(key_col), F.max(key_col))
        .collect()
    )
    return history_df.filter(
        any_of([key.isNull(), *(key.between(*bounds) for _, *bounds in ranges)])
    )


def deduplicate_across_batches(
    warehouse: Warehouse, table: Table, df: DataFrame, batch_id: int, id_col: str
) -> DataFrame:
    """Return the distinct rows whose serial ID no earlier batch wrote to the table."""
    history_df = read_earlier_batches(warehouse, table, batch_id)
    if history_df is None:
        return df.distinct()
    seen_ids = prune_by_serial_ranges(history_df.select(id_col), df, id_col)
    return df.distinct().join(seen_ids, id_col, "left_anti").select(*df.columns)


def append_new_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, batch_id: int, id_col: str
) -> DataFrame:
    """Deduplicate against earlier batches, append the new rows and return them as written."""
    warehouse.write_batch(
        table,
        deduplicate_across_batches(warehouse, table, df, batch_id, id_col),
        batch_id,
    )
    return warehouse.read(table).filter(col(BATCH) == batch_id).drop(BATCH)


def read_previous_state(
    warehouse: Warehouse, table: Table, batch_id: int, updates_df: DataFrame
) -> DataFrame:
    """Read a merged table's state before this batch, for the keys in ``updates_df``.

    The table's first key column must be a string.
    """
    changes = read_earlier_batches(warehouse, table.changes, batch_id)
    if changes is None:
        return updates_df.limit(0)
    rule = table.merge_rule
    leading_key, *other_keys = rule.key
    pruned_df = prune_by_key_ranges(changes, updates_df, leading_key)
    if other_keys:
        pruned_df = prune_by_range(pruned_df, updates_df, other_keys)
    # A hashed join key is compact and null-safe. A collision only adds a row that stays unchanged.
    key_hash = xxhash64(*rule.key).alias("_hash")
    key_lookup = Lookup.derived(updates_df.select(key_hash).distinct(), ["_hash"])
    matched_df = key_lookup.attach_to(pruned_df.select("*", key_hash), "inner")
    deduplicate = earliest_per_key if rule.keep_first else latest_per_key
    return materialize(
        deduplicate(matched_df, rule.key, (*rule.sequence, BATCH)).select(
            *updates_df.columns
        )
    )


def merge_running_totals(
    warehouse: Warehouse,
    table: Table,
    increments: DataFrame,
    batch_id: int,
    **agg_funcs: Callable[[str], Column],
) -> None:
    """Merge a batch's per-key increments into the table's running totals.

    Each value column is summed unless ``agg_funcs`` gives another aggregate function for it.
    """
    key_cols = table.merge_rule.key
    if has_earlier_batches(warehouse, table.changes, batch_id):
        increments = materialize(increments)
        previous_df = read_previous_state(warehouse, table, batch_id, increments)
        value_cols = (name for name in increments.columns if name not in key_cols)
        agg_exprs = (
            agg_funcs.get(name, F.sum)(name).alias(name) for name in value_cols
        )
        increments = (
            increments.unionByName(previous_df).groupBy(*key_cols).agg(*agg_exprs)
        )
    warehouse.merge(table, increments, batch_id)
