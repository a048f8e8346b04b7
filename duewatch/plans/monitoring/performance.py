"""Evaluate logged model scores against actual delivery outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from duewatch.functions.risk import risk_category
from duewatch.functions.shipment import is_labelled
from duewatch.functions.values import bucket_index, is_fraction, month_start
from duewatch.operators.auc import (
    binned_auc,
    exact_auc,
    count_outcomes_by_score,
    roc_auc,
)
from duewatch.operators.ordered import sliced_scan
from duewatch.plans.dashboards.current import get_known_outcomes, get_latest_scores
from duewatch.plans.in_service import InputResolver
from duewatch.plans.layers.decisions import score_shipments, load_lookups_and_forest
from duewatch.settings import LABEL, SCORE
from duewatch.sources.inputs import SCORE_ORDER
from duewatch.sources.warehouse import Warehouse

THRESHOLD_PERCENTS = tuple(range(5, 100, 5))


def get_labelled_scores(score_log: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return the latest score per version and shipment, if it is valid and the outcome is known."""
    latest = get_latest_scores(score_log, per=["model_version"]).filter(
        is_fraction(SCORE)
    )
    return latest.join(get_known_outcomes(shipments), "shipment_id")


def compute_auc_by_version(labelled: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC for each model version."""
    renames = {"late": "late_shipments", "on_time": "on_time_shipments"}
    return exact_auc(labelled, ["model_version"]).withColumnsRenamed(renames)


def compute_monthly_metrics(labelled: DataFrame) -> DataFrame:
    """Compute calibration and ranking metrics per version and month from shared per-score counts."""
    group_cols = ["model_version", "scored_month"]
    counts = count_outcomes_by_score(
        labelled.withColumn("scored_month", month_start("scored_at")), group_cols
    )
    score = col(SCORE)
    late = col("late")
    on_time = col("on_time")
    shipment_count = F.sum(late + on_time)
    squared_error = late * (1 - score) * (1 - score) + on_time * score * score
    return counts.groupBy(*group_cols).agg(
        shipment_count.alias("shipments"),
        (F.sum((late + on_time) * score) / shipment_count).alias("avg_risk_score"),
        (F.sum(late) / shipment_count).alias("actual_delay_rate"),
        (F.sum(squared_error) / shipment_count).alias("brier_score"),
        roc_auc(),
    )


def compute_threshold_metrics(labelled: DataFrame) -> DataFrame:
    """Compute each version's confusion matrix, precision and recall at every threshold.

    Shipments are pre-aggregated by the number of thresholds their score meets, so only a few
    aggregate rows are exploded across the thresholds.
    """
    thresholds_met = bucket_index(
        SCORE, [percent / 100 for percent in THRESHOLD_PERCENTS]
    )
    thresholds = posexplode(lit(list(THRESHOLD_PERCENTS))).alias(
        "place", "threshold_percent"
    )
    is_flagged = col("reached") > col("place")
    is_late = col(LABEL) == 1

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        labelled.groupBy("model_version", LABEL, thresholds_met.alias("reached"))
        .count()
        .select("*", thresholds)
        .groupBy("model_version", "threshold_percent")
        .agg(
            count_where(is_flagged & is_late).alias("true_positives"),
            count_where(is_flagged & ~is_late).alias("false_positives"),
            count_where(~is_flagged & is_late).alias("false_negatives"),
            count_where(~is_flagged & ~is_late).alias("true_negatives"),
            try_divide(
                count_where(is_flagged & is_late), count_where(is_flagged)
            ).alias("alert_precision"),
            try_divide(count_where(is_flagged & is_late), count_where(is_late)).alias(
                "alert_recall"
            ),
        )
    )


def compute_decile_gains(labelled: DataFrame) -> DataFrame:
    """Compute each version's cumulative gains by exact score decile, highest risk first."""
    scores = labelled.select(
        "model_version",
        (-col(SCORE)).alias("negated"),
        "shipment_id",
        LABEL,
        lit(1).alias("n"),
    )
    ranked = sliced_scan(
        scores, ["model_version"], ["negated", "shipment_id"], sums=["n"]
    )
    decile = expr("1 + 10 * (n_so_far - 1) div n_total").cast("int")
    window = Window.partitionBy("model_version")
    late_count = F.sum(F.sum(LABEL))
    cumulative_gain = try_divide(
        late_count.over(window.orderBy("decile")), late_count.over(window)
    )
    return (
        ranked.withColumn("decile", decile)
        .groupBy("model_version", "decile")
        .agg(
            count("*").alias("shipments"),
            avg(-col("negated")).alias("avg_risk_score"),
            avg(LABEL).alias("actual_delay_rate"),
            cumulative_gain.alias("captured_share"),
        )
    )


def compute_category_migration(
    score_log: DataFrame,
    shipments: DataFrame,
    old_version: str = "v1",
    new_version: str = "v2",
) -> DataFrame:
    """Compute the shipment count and delay rate for each pair of old and new risk categories."""

    def latest_category(version: str) -> Column:
        sort_key = when(col("model_version") == version, struct(*SCORE_ORDER))
        category = coalesce(max_by(risk_category(), sort_key), lit("Unscored"))
        return category.alias(f"{version}_category")

    category_pairs = (
        score_log.filter(col("model_version").isin(old_version, new_version))
        .groupBy("shipment_id")
        .agg(
            struct(latest_category(old_version), latest_category(new_version)).alias(
                "pair"
            )
        )
    )
    return (
        category_pairs.join(get_known_outcomes(shipments), "shipment_id", "left")
        .groupBy("pair")
        .agg(count("*").alias("shipments"), avg(LABEL).alias("actual_delay_rate"))
        .select("pair.*", "shipments", "actual_delay_rate")
    )


def _load_labelled_scores(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> DataFrame:
    inputs = InputResolver(spark, data_dir, warehouse)
    return get_labelled_scores(inputs.read("score_log"), inputs.read("shipments_raw"))


def roc_auc_exact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare model versions by exact ROC AUC."""
    return compute_auc_by_version(_load_labelled_scores(spark, data_dir, warehouse))


def model_quality_monthly(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Monitor each version's monthly ranking and calibration to detect when it needs retraining."""
    return compute_monthly_metrics(_load_labelled_scores(spark, data_dir, warehouse))


def threshold_tradeoff(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report confusion counts, precision and recall per threshold to evaluate category cutoffs."""
    return compute_threshold_metrics(_load_labelled_scores(spark, data_dir, warehouse))


def score_decile_gains(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare predicted and actual delay rates by score decile for each model version."""
    return compute_decile_gains(_load_labelled_scores(spark, data_dir, warehouse))


def risk_category_migration(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Show how shipments would change category if the newer model replaced the older one."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return compute_category_migration(
        inputs.read("score_log"), inputs.read("shipments_raw")
    )


def roc_auc_approx(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Approximate the saved forest's ROC AUC cheaply enough to run on every refresh."""
    inputs = InputResolver(spark, data_dir, warehouse)
    labelled = inputs.read("shipments_raw").filter(is_labelled())
    auc = binned_auc(score_shipments(labelled, *load_lookups_and_forest(inputs)))
    return auc.withColumnsRenamed({"late": "late_rows", "on_time": "on_time_rows"})
