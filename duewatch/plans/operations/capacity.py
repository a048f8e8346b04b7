"""Optimize rerouting using per-lane tariffs, subject to carrier capacity constraints.

A reroute saves late cost * (shipment risk - new carrier's delay rate) - fee. A lane's total saving
therefore depends only on which shipments are rerouted and which slots are filled, not on how they
are paired. Ranks and cumulative sums give the exact optimum, so no solver is needed and a lane
does not have to fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    pmod,
    when,
)

from duewatch.functions.values import is_fraction
from duewatch.operators.ordered import scan, sliced_scan
from duewatch.operators.skew import Lookup
from duewatch.plans.in_service import InputResolver
from duewatch.plans.operations.actions import (
    MIN_LANE_SHIPMENTS,
    smoothed_delay_rate,
    compute_lane_stats,
    get_open_decisions,
    compute_overall_delay_rate,
)
from duewatch.settings import SCORE
from duewatch.sources.inputs import LANE
from duewatch.sources.scratch import materialize
from duewatch.sources.warehouse import Warehouse


def build_capacity_plan(
    shipments: DataFrame, score_log: DataFrame, tariffs: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return open Medium- and High-risk shipments with costs and ``new_carrier`` (null if unchanged).

    Costs are expected values in cents. A shipment without a valid score falls back to its
    carrier's delay rate on the lane. Only carriers with enough history on a lane are eligible, and
    offers are deduplicated. Lanes without a valid tariff get no reroutes and null costs.
    """
    lane_stats = Lookup.derived(compute_lane_stats(shipments), (*LANE, "carrier"))
    rate = smoothed_delay_rate(
        col("late"), col("shipments"), compute_overall_delay_rate(lane_stats.rows)
    )
    late_cost = col("late_cost")
    fee = col("change_fee")
    risk = col("risk")
    tariff_lookup = Lookup.checked(
        tariffs.filter((late_cost > 0) & (fee >= 0)), LANE, "tariffs"
    )
    decisions = get_open_decisions(shipments, score_log, "carrier", *LANE)
    at_risk = materialize(
        tariff_lookup.attach_to(
            lane_stats.attach_to(decisions.filter(col("risk_category") != "Low"))
        )
        .withColumn("risk", when(is_fraction(SCORE), col(SCORE)).otherwise(rate))
        .select("shipment_id", *LANE, "risk_category", "carrier", risk, late_cost, fee)
    )
    capacity = (
        offers.filter(col("spare_slots") > 0)
        .distinct()
        .groupBy(*LANE, "carrier")
        .agg(F.sum("spare_slots").alias("slots"))
    )
    eligible_capacity = lane_stats.attach_to(capacity, "inner").filter(
        col("shipments") >= MIN_LANE_SHIPMENTS
    )
    candidates = at_risk.withColumn("break_even", risk - fee / late_cost).filter(
        "break_even > 0"
    )
    reroutes = select_optimal_reroutes(
        candidates.select("shipment_id", *LANE, "carrier", "break_even"),
        eligible_capacity.select(
            *LANE, col("carrier").alias("new_carrier"), "slots", rate.alias("rate")
        ),
    )
    cost_if_kept = risk * late_cost
    planned_cost = coalesce(col("rate") * late_cost + fee, cost_if_kept)
    return at_risk.join(reroutes, "shipment_id", "left").select(
        "shipment_id",
        *LANE,
        "risk_category",
        "carrier",
        "new_carrier",
        cost_if_kept.alias("cost_if_kept"),
        planned_cost.alias("planned_cost"),
        (cost_if_kept - planned_cost).alias("expected_saving"),
    )


def select_optimal_reroutes(candidates: DataFrame, capacity: DataFrame) -> DataFrame:
    """Return the reroutes (``shipment_id``, ``new_carrier``, ``rate``) that maximize total gain.

    A candidate's gain is its ``break_even`` minus the ``rate`` of a ``new_carrier``, which must
    differ from its current ``carrier`` and can take at most ``slots`` shipments on the lane.

    The top-ranked shipments and slots can be matched unless one carrier accounts for more than
    half of them combined. In that case every reroute in the optimal plan is either from or to that
    carrier, and the two directions can be solved independently.
    """
    capacity = materialize(capacity)
    flows = _compute_carrier_flows(
        _match_shipments_to_slots(candidates, capacity, LANE)
    )
    dominant = flows.filter("leaving + arriving > leaving_total").select(
        *LANE, "carrier"
    )
    dominant = Lookup.derived(dominant.toDF(*LANE, "dominant"), LANE)

    def with_direction(df: DataFrame, is_outbound: Column) -> DataFrame:
        flagged = dominant.attach_to(df).withColumn(
            "outward", is_outbound.eqNullSafe(True)
        )
        return flagged.drop("dominant")

    candidates = with_direction(candidates, col("carrier") == col("dominant"))
    capacity = with_direction(capacity, col("new_carrier") != col("dominant"))
    return _reassign_to_other_carriers(
        materialize(_match_shipments_to_slots(candidates, capacity, (*LANE, "outward")))
    )


def _with_group_position(
    df: DataFrame, group_cols: Sequence[str], sort_key: Column
) -> DataFrame:
    """Add ``place``, the zero-based row number within each group, ordered by ``sort_key``."""
    scan_input = df.withColumns({"order": sort_key, "rows": lit(1)})
    ranked = sliced_scan(
        scan_input, group_cols, ["order", "shipment_id"], sums=["rows"]
    )
    return ranked.select(*df.columns, (col("rows_so_far") - 1).alias("place"))


def _in_cumulative_range(position: Column, count_col: str) -> Column:
    end = col(f"{count_col}_so_far")
    return (position >= end - col(count_col)) & (position < end)


def _match_shipments_to_slots(
    candidates: DataFrame, capacity: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Match shipments to slots by rank, regardless of carrier, keeping pairs with positive gain."""
    slot_ranges = Lookup.derived(
        scan(capacity, group_cols, ["rate", "new_carrier"], sums=["slots"]), group_cols
    )
    return (
        slot_ranges.attach_to(
            _with_group_position(candidates, group_cols, -col("break_even")), "inner"
        )
        .filter(
            _in_cumulative_range(col("place"), "slots")
            & (col("break_even") > col("rate"))
        )
        .select("shipment_id", *LANE, "carrier", "new_carrier", "rate")
    )


def _compute_carrier_flows(matches: DataFrame) -> DataFrame:
    """Count ``leaving`` and ``arriving`` shipments per lane and carrier, with cumulative sums."""
    outbound = matches.select(*LANE, "carrier", lit(None).cast("double").alias("rate"))
    counts = (
        outbound.union(matches.select(*LANE, "new_carrier", "rate"))
        .groupBy(*LANE, "carrier")
        .agg(
            count_if(isnull("rate")).alias("leaving"),
            count("rate").alias("arriving"),
            F.max("rate").alias("rate"),
        )
    )
    return scan(counts, LANE, ["carrier"], sums=["leaving", "arriving"])


def _reassign_to_other_carriers(matches: DataFrame) -> DataFrame:
    """Permute the matched slots so that no shipment is assigned to its current carrier.

    Shipments and slots are both ordered by carrier, then the slots are cyclically shifted until
    each carrier's slots start after its shipments end.
    """
    overlap = col("leaving_so_far") - col("arriving_so_far") + col("arriving")
    slot_ranges = _compute_carrier_flows(matches).withColumn(
        "turn", F.max(overlap).over(Window.partitionBy(*LANE))
    )
    slot_ranges = slot_ranges.filter("arriving > 0").withColumnRenamed(
        "carrier", "new_carrier"
    )
    ranked = _with_group_position(
        matches.drop("new_carrier", "rate"), LANE, col("carrier")
    )
    slot_index = pmod(col("place") - col("turn"), col("leaving_total"))
    assignments = (
        Lookup.derived(slot_ranges, LANE)
        .attach_to(ranked, "inner")
        .filter(_in_cumulative_range(slot_index, "arriving"))
    )
    return assignments.select("shipment_id", "new_carrier", "rate")


def reroute_capacity_plan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Allocate spare carrier capacity to at-risk shipments, minimizing delay costs and fees."""
    inputs = InputResolver(spark, data_dir, warehouse)
    table_names = ("shipments_raw", "score_log", "tariffs", "spare_capacity")
    return build_capacity_plan(*map(inputs.read, table_names))
