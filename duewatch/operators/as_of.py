"""Point-in-time joins that enrich each row with its key's data from earlier days."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, isnotnull, lit

from duewatch.operators.skew import Lookup


def join_prior_aggregates(
    facts: DataFrame,
    events: DataFrame,
    key: str,
    day: str,
    agg_fn: Callable[[str], Column],
) -> DataFrame:
    """Join each fact to the aggregates of its key's events on strictly earlier days.

    Both inputs have the ``key`` and ``day`` columns; all other event columns are aggregated.
    ``agg_fn`` must support re-aggregating its own results, as sum and max do. Struct values are
    flattened into their fields. Facts with no earlier event, or with a null key or day, get
    nulls.

    Facts and events are each reduced to one row per key and day before the union, so the window
    size depends on the number of calendar days rather than on a key's row count.
    """
    not_null = isnotnull(key) & isnotnull(day)
    dtypes = {name: dtype for name, dtype in events.dtypes if name not in (key, day)}
    daily_df = (
        events.filter(not_null)
        .groupBy(key, day)
        .agg(*(agg_fn(c).alias(c) for c in dtypes))
    )
    keys_df = (
        facts.filter(not_null)
        .select(key, day)
        .distinct()
        .withColumn("_asked", lit(True))
    )

    prior_window = (
        Window.partitionBy(key)
        .orderBy(day, asc_nulls_last("_asked"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    flat_cols = [
        f"{c}.*" if dtype.startswith("struct") else c for c, dtype in dtypes.items()
    ]
    prior_df = (
        keys_df.unionByName(daily_df, allowMissingColumns=True)
        .withColumns({name: agg_fn(name).over(prior_window) for name in dtypes})
        .filter("_asked")
        .select(key, day, *flat_cols)
    )
    return Lookup.derived(prior_df, [key, day]).attach_to(facts)
