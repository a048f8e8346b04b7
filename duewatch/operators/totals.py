"""Helpers for adding grand totals to grouped rows and unpivoting aggregates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from duewatch.sources.scratch import materialize


def with_total(grouped_df: DataFrame, total: Column, name: str) -> DataFrame:
    """Add a column containing an aggregate computed over all rows.

    The input is materialized to avoid scanning its source twice. Using a scalar subquery avoids
    moving all rows to a single partition, as an unpartitioned window would.
    """
    grouped_df = materialize(grouped_df)
    return grouped_df.withColumn(name, grouped_df.agg(total).scalar())


def aggregate_rows(
    df: DataFrame, label_col: str, measures: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute all aggregates in one pass and return one row per label, even on empty input.

    ``measures`` maps each value of ``label_col`` to that row's named aggregate expressions.
    """
    structs = (
        struct(
            lit(label).alias(label_col),
            *(expr.alias(name) for name, expr in aggs.items())
        )
        for label, aggs in measures.items()
    )
    return df.agg(array(*structs).alias("_entries")).select(inline("_entries"))
