"""Select the latest or earliest row per key.

Uses aggregates instead of windows: with map-side partial aggregation, each task shuffles only one
row per key, however skewed the key is.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key."""
    return _select_row_per_key(max_by, rows, key, order)


def earliest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order`` values for each key."""
    return _select_row_per_key(min_by, rows, key, order)


def _select_row_per_key(
    agg_fn: Callable[[Column, Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    values = struct(*(name for name in rows.columns if name not in key))
    selected_df = rows.groupBy(*key).agg(
        agg_fn(values, struct(*order)).alias("_picked")
    )
    return selected_df.select(*key, "_picked.*")
