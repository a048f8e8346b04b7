"""ROC AUC computed from per-score class counts, without pairwise row comparisons.

Input rows must have a delay_risk_score and an is_late label of 0 or 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from duewatch.operators.ordered import sliced_scan
from duewatch.settings import LABEL, SCORE
from duewatch.sources.scratch import materialize

_CLASSES = ("late", "on_time")


def count_outcomes_by_score(
    scored_df: DataFrame, group: Sequence[str] = ()
) -> DataFrame:
    """Count late and on_time per group and score, with on_time_so_far summed by ascending score."""
    counts = scored_df.groupBy(*group, SCORE).agg(*_class_counts())
    return sliced_scan(counts, group, [SCORE], sums=["on_time"])


def roc_auc() -> Column:
    """Return the ROC AUC aggregate over ranked outcome counts; null if either class is absent.

    A late/on-time pair counts as 1 if the late row scores higher, and as 0.5 if the scores tie.
    """
    negatives_below = col("on_time_so_far") - col("on_time") / 2
    return _pair_fraction(col("late") * negatives_below).alias("roc_auc")


def exact_auc(scored_df: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Return the late and on_time counts and the exact roc_auc for each group."""
    return (
        count_outcomes_by_score(scored_df, group)
        .groupBy(*group)
        .agg(*_class_totals(), roc_auc())
    )


def binned_auc(
    scored_df: DataFrame, tolerance: float = 0.001, bins: int = 4096
) -> DataFrame:
    """Return one row with late, on_time and a roc_auc guaranteed to be within the tolerance.

    Builds a fixed-size histogram in one pass. Only pairs within a bin of unequal scores can be
    miscounted, each by 0.5, which bounds the error. Falls back to the exact AUC if scores are so
    tightly clustered that the bound exceeds the tolerance.
    """
    clipped = greatest(lit(0.0), least(lit(1.0), SCORE))
    histogram = scored_df.groupBy(floor(clipped * bins).alias("bin")).agg(
        *_class_counts(), (F.min(SCORE) < F.max(SCORE)).alias("mixed")
    )
    max_bin_error = when(col("mixed"), col("late") * (col("on_time") / 2)).otherwise(
        0.0
    )
    estimate = materialize(
        sliced_scan(histogram, [], ["bin"], sums=["on_time"]).agg(
            *_class_totals(),
            roc_auc(),
            _pair_fraction(max_bin_error).alias("error_bound")
        )
    )
    if (estimate.first().error_bound or 0.0) > tolerance:
        return exact_auc(scored_df)
    return estimate.drop("error_bound")


def _class_counts() -> list[Column]:
    label = col(LABEL)
    return [count_if(label == 1).alias("late"), count_if(label == 0).alias("on_time")]


def _class_totals() -> list[Column]:
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in _CLASSES]


def _pair_fraction(pairs: Column) -> Column:
    """Normalize by the total pair count, in doubles because a few billion rows overflow bigint."""
    return try_divide(F.sum(pairs), F.sum("late").cast("double") * F.sum("on_time"))
