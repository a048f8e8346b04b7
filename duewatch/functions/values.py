"""Predicates and conversions for numbers and dates that may be null, NaN or infinite."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnan, isnull, trunc, when


def is_missing(col_name: str) -> Column:
    """True for null and NaN."""
    return isnull(col_name) | isnan(col(col_name).cast("double"))


def is_finite(col_name: str) -> Column:
    """True for a finite number. Spark orders NaN above infinity, so one check excludes both."""
    return F.abs(col(col_name).cast("double")) < float("inf")


def is_fraction(col_name: str) -> Column:
    """True for a number between 0 and 1, inclusive."""
    return col(col_name).between(0, 1)


def nan_as_null(col_name: str) -> Column:
    """Replace NaN with null, preserving the column name."""
    return when(~isnan(col_name), col(col_name)).alias(col_name)


def month_start(col_name: str) -> Column:
    """Truncate a date or timezone-naive timestamp to the first day of its month."""
    return trunc(col(col_name).cast("date"), "month")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*col_names: str) -> Column:
    """True if none of the columns is null. Unlike dropna, this supports predicate pushdown."""
    return all_of(col(col_name).isNotNull() for col_name in col_names)


def bucket_index(col_name: str, edges: Iterable[float]) -> Column:
    """Count the bin edges <= the value. Scaling and flooring would misbin some boundary values."""
    return reduce(operator.add, ((col(col_name) >= edge).cast("int") for edge in edges))
