"""Summary metrics that each layer logs after writing its table."""

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count

log = logging.getLogger(__name__)


def log_distribution(
    title: str, df: DataFrame, group_col: Column | str, *extra_aggs: Column
) -> list[Row]:
    """Log the total row count and aggregates by ``group_col``, and return one row per group."""
    groups = df.groupBy(group_col).agg(count("*").alias("rows"), *extra_aggs).collect()
    total = sum(group.rows for group in groups)
    log.info(
        "%s: %d rows, %s",
        title,
        total,
        [group.asDict() for group in sorted(groups, key=str)],
    )
    return groups
