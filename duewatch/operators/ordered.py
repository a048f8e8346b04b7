"""Running sums and lag/lead values within ordered groups of any size.

A window sorts each group in a single task. That is fine for a shipment's few updates, but not for
all scores of a model version. ``sliced_scan`` returns the same columns as ``scan`` but distributes
large groups across multiple tasks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from duewatch.operators.skew import Lookup
from duewatch.sources.scratch import materialize

Scan = Callable[..., DataFrame]


def scan(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str] = (),
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and lag/lead values per group in ascending order, which must have no ties.

    Each column in ``sums`` gets ``<name>_so_far``, including the current row, and ``<name>_total``.
    Each column in ``neighbours`` gets ``<name>_previous`` and ``<name>_next``, null at group
    boundaries. These input columns must not contain nulls; wrap nullable ones in a struct.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_cols = {}
    for name in sums:
        new_cols[f"{name}_so_far"] = F.sum(name).over(running_window)
        new_cols[f"{name}_total"] = F.sum(name).over(full_window)
    for name in neighbours:
        new_cols[f"{name}_previous"] = lag(name).over(window)
        new_cols[f"{name}_next"] = lead(name).over(window)
    return rows.withColumns(new_cols)


def sliced_scan(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str] = (),
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Compute ``scan`` for groups that are too large for one task.

    Rows are range-partitioned into balanced slices, and each slice is scanned independently. Sum
    offsets and lag/lead values at slice boundaries come from one summary row per slice and group.
    """
    # Range boundaries come from a sample; the checkpoint makes both uses see the same slices.
    keys = {
        "_group": struct(*group) if group else lit(0),
        "_slice": spark_partition_id(),
    }
    sliced_df = materialize(rows.repartitionByRange(*group, *order).withColumns(keys))
    n_slices = sliced_df.rdd.getNumPartitions()
    if n_slices <= 1:
        return scan(sliced_df, list(keys), order, sums, neighbours).drop(*keys)

    window = Window.partitionBy("_group").orderBy("_slice")
    prior_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    offsets, boundary_values = {}, {}
    for name in sums:
        offsets[f"{name}_so_far"] = coalesce(
            F.sum(F.sum(name)).over(prior_window), lit(0)
        )
        offsets[f"{name}_total"] = F.sum(F.sum(name)).over(full_window) - F.sum(name)
    for name in neighbours:
        boundary_values[f"{name}_previous"] = lag(max_by(name, struct(*order))).over(
            window
        )
        boundary_values[f"{name}_next"] = lead(min_by(name, struct(*order))).over(
            window
        )

    summary_cols = (
        value.alias(name) for name, value in (offsets | boundary_values).items()
    )
    summary_df = sliced_df.groupBy(*keys).agg(struct(*summary_cols).alias("_others"))
    corrections = col("_others")
    # Partition by ID, since hash partitioning would give some tasks several slices and others none.
    repartitioned_df = sliced_df.repartitionById(n_slices, "_slice")
    scanned_df = scan(repartitioned_df, list(keys), order, sums, neighbours)
    return (
        Lookup.derived(summary_df, list(keys))
        .attach_to(scanned_df)
        .withColumns({name: col(name) + corrections[name] for name in offsets})
        .withColumns(
            {name: coalesce(name, corrections[name]) for name in boundary_values}
        )
        .drop(*keys, "_others")
    )
