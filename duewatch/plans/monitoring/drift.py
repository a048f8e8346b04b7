"""Score, feature and volume drift metrics, which can be computed before labels are available."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    log,
    posexplode,
    try_divide,
    when,
    zip_with,
)

from duewatch.functions.values import bucket_index, is_finite, is_fraction, month_start
from duewatch.operators.forest import feature_array
from duewatch.operators.ordered import sliced_scan
from duewatch.operators.totals import aggregate_rows
from duewatch.plans.in_service import InputResolver
from duewatch.plans.layers.gold import gold_from_inputs
from duewatch.settings import FEATURES, SCORE
from duewatch.sources.inputs import Inputs
from duewatch.sources.warehouse import Warehouse

BASELINE_YEAR = 2023


def compute_score_psi(
    score_log: DataFrame, baseline_year: int, num_bins: int = 10
) -> DataFrame:
    """Compute each version's population stability index (PSI) for later months vs. the baseline year.

    A pseudocount of 0.5 is added to every bin so that an empty bin does not make the PSI infinite.
    """
    year = F.year("scored_at")
    bin_index = bucket_index(
        SCORE, [edge / num_bins for edge in range(1, num_bins)]
    ).alias("bin")
    comparison_month = when(year > baseline_year, month_start("scored_at")).alias(
        "scored_month"
    )
    proportions = (
        (count_if(col("bin") == i) + 0.5) / (count("*") + num_bins / 2)
        for i in range(num_bins)
    )
    distributions = (
        score_log.filter(is_fraction(SCORE) & (year >= baseline_year))
        .select("score_id", "model_version", comparison_month, bin_index)
        .distinct()
        .groupBy("model_version", "scored_month")
        .agg(count("*").alias("scores"), array(*proportions).alias("shares"))
    )
    baseline = F.max(when(isnull("scored_month"), col("shares")))
    terms = zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return (
        distributions.withColumn(
            "baseline", baseline.over(Window.partitionBy("model_version"))
        )
        .filter(isnotnull("scored_month"))
        .select("model_version", "scored_month", "scores", psi.alias("stability_index"))
    )


def compute_ks_distances(gold: DataFrame, is_current: Column) -> DataFrame:
    """Compute each feature's exact Kolmogorov-Smirnov distance between current and baseline rows.

    The two empirical CDFs change only at observed values, so they are compared using counts per
    distinct value.
    """
    counts = (
        gold.select(
            is_current.alias("is_current"), posexplode(feature_array()).alias("at", "x")
        )
        .filter(is_finite("x"))
        .groupBy("at", "x")
        .agg(
            count_if(~col("is_current")).alias("old"),
            count_if("is_current").alias("new"),
        )
    )
    cdf_diff = F.abs(
        try_divide("old_so_far", "old_total") - try_divide("new_so_far", "new_total")
    )
    cdf_steps = sliced_scan(counts, ["at"], ["x"], sums=["old", "new"]).withColumn(
        "gap", cdf_diff
    )

    def build_aggregates(feature_index: int) -> dict[str, Column]:
        def mask_to_feature(col_name: str) -> Column:
            return when(col("at") == feature_index, col(col_name))

        return {
            "baseline_rows": coalesce(F.sum(mask_to_feature("old")), lit(0)),
            "current_rows": coalesce(F.sum(mask_to_feature("new")), lit(0)),
            "ks_distance": F.max(mask_to_feature("gap")),
        }

    feature_aggregates = {name: build_aggregates(i) for i, name in enumerate(FEATURES)}
    return aggregate_rows(cdf_steps, "feature", feature_aggregates)


def compute_scoring_volume(
    score_log: DataFrame, relative_error: float = 0.01
) -> DataFrame:
    """Count log rows and approximate distinct shipments per version and month (null for all time).

    The HyperLogLog++ sketch depends only on the set of IDs, not on their order or duplicates.
    """
    scores = score_log.withColumn("scored_month", month_start("scored_at"))
    grouping_sets = [["model_version", "scored_month"], ["model_version"]]
    return scores.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        count("*").alias("log_rows"),
        approx_count_distinct("shipment_id", relative_error).alias("approx_shipments"),
    )


def score_drift_monthly(
    spark: SparkSession, data_dir: str, baseline_year: int = BASELINE_YEAR
) -> DataFrame:
    """Measure monthly score drift relative to the baseline year."""
    return compute_score_psi(Inputs(spark, data_dir).read("score_log"), baseline_year)


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    baseline_year: int = BASELINE_YEAR,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Measure how each feature's distribution changed from the baseline year to the next."""
    inputs = InputResolver(spark, data_dir, warehouse)
    gold = gold_from_inputs(inputs, keep=[F.year("order_date").alias("year")])
    comparison_rows = gold.filter(
        col("year").isin(baseline_year, baseline_year + 1)
    ).distinct()
    return compute_ks_distances(comparison_rows, col("year") > baseline_year)


def distinct_shipments_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct shipments each model version scored, by month and overall."""
    return compute_scoring_volume(Inputs(spark, data_dir).read("score_log"))
