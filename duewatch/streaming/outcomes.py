"""Stream-stream interval join of scores with subsequent deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    floor,
    isnotnull,
    lit,
    make_dt_interval,
    sequence,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from duewatch.functions.shipment import late_label, is_delivery_event
from duewatch.functions.values import nan_as_null
from duewatch.operators.skew import Lookup
from duewatch.session import run_concurrently
from duewatch.settings import LABEL, SCORE
from duewatch.sources.inputs import Inputs
from duewatch.sources.tables import (
    BATCH,
    SCORE_OUTCOMES,
    SEEN_DELIVERIES,
    SEEN_SCORES,
    Table,
)
from duewatch.sources.warehouse import Warehouse
from duewatch.streaming.batches import (
    run_available_now,
    read_earlier_batches,
    for_each_batch,
    append_new_rows,
)

HORIZON_DAYS = 14
PAIR_COLUMNS = ("score_id", "update_id", "shipment_id", "model_version", SCORE, LABEL)


def outcome_stream(
    warehouse: Warehouse,
    scores: DataFrame,
    updates: DataFrame,
    horizon_days: int = HORIZON_DAYS,
) -> DataStreamWriter:
    """Join each score to its shipment's deliveries within the horizon and append the pairs.

    A pair is written by the first batch in which both sides are available, in either arrival order.
    """
    scores = scores.select(
        "score_id", "shipment_id", "model_version", "scored_at", nan_as_null(SCORE)
    )
    deliveries = updates.filter(is_delivery_event()).select(
        "update_id", "shipment_id", "updated_at", late_label()
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def append_unseen(table: Table, source_df: DataFrame, id_col: str) -> DataFrame:
            df = batch.filter(isnotnull(id_col)).select(*source_df.columns)
            return append_new_rows(warehouse, table, df, batch_id, id_col)

        new_scores, new_deliveries = run_concurrently(
            warehouse.spark,
            [
                lambda: append_unseen(SEEN_SCORES, scores, "score_id"),
                lambda: append_unseen(SEEN_DELIVERIES, deliveries, "update_id"),
            ],
        )
        all_scores = warehouse.read(SEEN_SCORES)
        pairs = _join_within_days(
            new_deliveries, "updated_at", all_scores, "scored_at", -horizon_days
        )
        old_deliveries = read_earlier_batches(warehouse, SEEN_DELIVERIES, batch_id)
        if old_deliveries is not None:
            late_score_pairs = _join_within_days(
                new_scores, "scored_at", old_deliveries, "updated_at", horizon_days
            )
            pairs = pairs.union(late_score_pairs)
        warehouse.write_batch(SCORE_OUTCOMES, pairs.hint("rebalance"), batch_id)

    events = scores.unionByName(deliveries, allowMissingColumns=True)
    return for_each_batch(events, warehouse, "score_outcomes", process_batch)


def _join_within_days(
    new_df: DataFrame,
    time_col: str,
    other_df: DataFrame,
    other_time_col: str,
    days: int,
) -> DataFrame:
    """Join new rows by shipment to ``other_df`` rows up to ``days`` later, or earlier if negative.

    The join key includes a time bucket ``abs(days)`` days wide, so each new row is compared with
    only two buckets of its shipment's history. Old files outside the batch's time range are skipped.
    """
    start = col(time_col) + make_dt_interval(lit(min(days, 0)))
    end = col(time_col) + make_dt_interval(lit(max(days, 0)))

    def to_bucket(timestamp: Column) -> Column:
        return floor(unix_date(timestamp.cast("date")) / abs(days))

    buckets = explode(sequence(to_bucket(start), to_bucket(end)))
    lookup = Lookup.derived(
        new_df.withColumn("period", buckets), ["shipment_id", "period"]
    )
    date_range = new_df.agg(
        F.min(start).cast("date"), date_add(F.max(end).cast("date"), 1)
    )
    ((min_date, max_date),) = date_range.collect()
    other_time = col(other_time_col)
    pruned_df = other_df.filter(other_time.between(lit(min_date), lit(max_date)))
    joined_df = lookup.attach_to(
        pruned_df.withColumn("period", to_bucket(other_time)), "inner"
    )
    return joined_df.filter(other_time.between(start, end)).select(*PAIR_COLUMNS)


def stream_score_outcomes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join scores with subsequent deliveries to feed live model monitoring."""
    inputs = Inputs(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    scores = inputs.stream("score_log")
    updates = inputs.stream("shipment_updates")
    run_available_now(outcome_stream(warehouse, scores, updates))
    return warehouse.read(SCORE_OUTCOMES).drop(BATCH)
