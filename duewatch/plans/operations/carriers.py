"""Carrier on-time performance reports."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from duewatch.functions.shipment import is_cancelled
from duewatch.functions.values import all_not_null, month_start
from duewatch.operators.effects import fit_ridge_effects
from duewatch.plans.deliveries import delay_rate, delay_aggregates, deliveries
from duewatch.plans.in_service import InputResolver
from duewatch.sources.inputs import ROUTE
from duewatch.sources.scratch import materialize
from duewatch.sources.warehouse import Warehouse

BACKLOG_FROM = date(2023, 1, 1)
BACKLOG_TO = date(2024, 12, 31)


def build_monthly_scorecard(shipments: DataFrame) -> DataFrame:
    """Compute the delay rate, exact p90 delay, rank and trend per carrier and due month.

    Delays are whole days, so the percentile is computed from a small histogram to avoid a sort.
    """
    group_keys = ("carrier", "due_month")
    due_month = month_start("expected_delivery_date").alias("due_month")
    histogram = (
        deliveries(shipments.filter(all_not_null("carrier")), "carrier", due_month)
        .groupBy(*group_keys, "delay")
        .agg(*delay_aggregates())
        # All later steps except the ranking are per carrier, so they can share one shuffle.
        .repartition("carrier")
    )
    month_window = Window.partitionBy(*group_keys)
    cumulative_count = F.sum("shipments").over(month_window.orderBy("delay"))
    monthly = (
        histogram.withColumn(
            "covers", 10 * cumulative_count >= 9 * F.sum("shipments").over(month_window)
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("shipments").alias("shipments"),
            (F.sum("late") / F.sum("shipments")).alias("delay_rate"),
            F.min(when(col("covers"), col("delay"))).alias("p90_delay_days"),
        )
    )
    carrier_window = Window.partitionBy("carrier").orderBy("due_month")
    is_consecutive = lag("due_month").over(carrier_window) == add_months(
        "due_month", -1
    )
    previous_rate = when(is_consecutive, lag("delay_rate").over(carrier_window))
    rank = F.rank().over(Window.partitionBy("due_month").orderBy("delay_rate"))
    return monthly.withColumn("previous_delay_rate", previous_rate).select(
        *monthly.columns, rank.alias("month_rank"), "previous_delay_rate"
    )


def compute_overdue_backlog(
    shipments: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count overdue, undelivered shipments per carrier and day.

    Each shipment emits +1 on its first overdue day and -1 after its last, and a running sum gives
    the backlog. This takes two rows per shipment instead of one per overdue day.
    """
    first_overdue_day = date_add("expected_delivery_date", 1)
    overdue_intervals = (
        shipments.filter(
            all_not_null("carrier", "expected_delivery_date") & ~is_cancelled()
        )
        .select(
            "shipment_id",
            "carrier",
            greatest(first_overdue_day, lit(first_day)).alias("enters"),
            least("actual_delivery_date", lit(last_day)).alias("last"),
            (first_overdue_day >= first_day).cast("int").alias("is_new"),
        )
        .filter(col("enters") <= col("last"))
        .distinct()
    )

    def make_event(day: Column, delta: int, is_new: Column) -> Column:
        return struct(day.alias("day"), lit(delta).alias("change"), is_new.alias("new"))

    events = array(
        make_event(col("enters"), 1, col("is_new")),
        make_event(date_add("last", 1), -1, lit(0)),
    )
    carrier_window = Window.partitionBy("carrier").orderBy("day")
    valid_until = date_sub(
        lead("day", default=last_day + timedelta(1)).over(carrier_window), 1
    )
    backlog = (
        overdue_intervals.select("carrier", inline(events))
        .groupBy("carrier", "day")
        .agg(F.sum("change").alias("change"), F.sum("new").alias("new"))
        .withColumns(
            {
                "overdue_shipments": F.sum("change").over(carrier_window),
                "until": valid_until,
            }
        )
        .filter(col("overdue_shipments") > 0)
    )
    newly_overdue = when(col("report_date") == col("day"), col("new")).otherwise(0)
    return backlog.withColumn("report_date", explode(sequence("day", "until"))).select(
        "carrier",
        "report_date",
        "overdue_shipments",
        newly_overdue.alias("newly_overdue"),
    )


def compute_route_adjusted_rates(
    shipments: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Compute each carrier's raw delay rate and its rate adjusted for route mix.

    Lateness is modelled as the overall rate plus a carrier effect plus a route effect. The ridge
    penalty shrinks the effects of low-volume carriers and routes towards zero.
    """
    carrier_route_stats = materialize(
        deliveries(shipments.filter(all_not_null("carrier", *ROUTE)), "carrier", *ROUTE)
        .groupBy("carrier", *ROUTE)
        .agg(*delay_aggregates())
    )
    ((overall_rate,),) = carrier_route_stats.agg(
        F.sum("late") / F.sum("shipments")
    ).collect()
    overall_rate = lit(overall_rate).cast("double")
    centred_stats = carrier_route_stats.select(
        col("carrier").alias("level"),
        struct(*ROUTE).alias("block"),
        col("shipments").alias("rows"),
        (col("late") - overall_rate * col("shipments")).alias("total"),
    )
    effects = fit_ridge_effects(centred_stats, penalty).withColumnRenamed(
        "level", "carrier"
    )
    return (
        carrier_route_stats.groupBy("carrier")
        .agg(F.sum("shipments").alias("shipments"), F.sum("late").alias("late"))
        .join(effects, "carrier")
        .select(
            "carrier",
            "shipments",
            delay_rate().alias("delay_rate"),
            (overall_rate + col("effect")).alias("adjusted_delay_rate"),
        )
    )


def carrier_monthly_scorecard(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank carriers by monthly delay rate, with their p90 delay and previous month's rate."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return build_monthly_scorecard(inputs.read("shipments_raw"))


def overdue_backlog_daily(
    spark: SparkSession,
    data_dir: str,
    first_day: date = BACKLOG_FROM,
    last_day: date = BACKLOG_TO,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Count each carrier's overdue shipments per day."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return compute_overdue_backlog(inputs.read("shipments_raw"), first_day, last_day)


def carrier_route_delay_effects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report carrier delay rates, controlling for the routes each carrier serves."""
    inputs = InputResolver(spark, data_dir, warehouse)
    return compute_route_adjusted_rates(inputs.read("shipments_raw"))
