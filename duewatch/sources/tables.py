"""Warehouse table definitions, grouped by layer."""

from dataclasses import dataclass

from duewatch.sources.inputs import SCORE_ORDER, UPDATE_ORDER

BATCH = "batch_no"
DELETED = "is_deleted"


@dataclass(frozen=True)
class MergeRule:
    """The merge key and deduplication order for changes to a table.

    Changes are ordered by the ``sequence`` columns, then by batch number. The latest per key is
    kept, or the earliest if ``keep_first`` is set, and upserted as that key's only row. With
    ``in_place``, the merge is update-only: it updates every matching row and inserts nothing.
    """

    key: tuple[str, ...]
    sequence: tuple[str, ...] = ()
    keep_first: bool = False
    in_place: bool = False


@dataclass(frozen=True)
class Table:
    """A warehouse table's location and layout. Auxiliary tables are stored under their owner."""

    layer: str
    name: str
    partition_by: str | None = None
    merge_rule: MergeRule | None = None
    owner: str | None = None
    subfolder: str = ""

    @property
    def loaded(self) -> "Table":
        """The base table: the last full load, without any later merges."""
        return Table(
            self.layer, f"{self.name}_loaded", self.partition_by, owner=self.name
        )

    @property
    def changes(self) -> "Table":
        """The change log. It is stored inside the table directory, so a new full load resets it."""
        return Table(
            self.layer, f"{self.name}_changes", BATCH, None, self.name, "/_merged/rows"
        )

    @property
    def folded(self) -> "Table":
        """The keys and sequence values of the changes compacted into the base table."""
        return Table(
            self.layer, f"{self.name}_folded", None, None, self.name, "/_merged/folded"
        )


SHIPMENT_KEY = ("shipment_id",)

SHIPMENTS = Table(
    "bronze",
    "shipments_raw",
    merge_rule=MergeRule(SHIPMENT_KEY, ("last_updated_at", "last_update_id")),
)
QUARANTINE = Table("bronze", "rejected_lines")
STREAMED_SHIPMENTS = Table("bronze", "streamed_shipments", BATCH)
STREAMED_QUARANTINE = Table("bronze", "streamed_rejected_lines", BATCH)
FILE_LEDGER = Table("bronze", "file_ledger", merge_rule=MergeRule(("file_name",)))

WEATHER = Table("silver", "weather_risk")
TRAFFIC = Table("silver", "traffic_risk")
CARRIERS = Table("silver", "carrier_reliability")
COMPUTED_WEATHER = Table("silver", "computed_weather_risk")
COMPUTED_TRAFFIC = Table("silver", "computed_traffic_risk")
COMPUTED_CARRIERS = Table("silver", "computed_carrier_reliability")
SHIPMENT_FEATURES = Table("silver", "shipment_features", partition_by="order_month")
REPAIRED_SHIPMENTS = Table("silver", "repaired_shipments")
STATUS_HISTORY = Table("silver", "shipment_status_history")
SHIPMENT_STATE = Table(
    "silver", "shipment_state", merge_rule=MergeRule(SHIPMENT_KEY, UPDATE_ORDER)
)
CURRENT_RISK = Table(
    "silver", "current_risk", merge_rule=MergeRule(SHIPMENT_KEY, SCORE_ORDER)
)
RISK_COUNTS = Table(
    "silver", "risk_tally", merge_rule=MergeRule(("risk_category", "scored_at"))
)
SEEN_REPORTS = Table("silver", "seen_delivery_reports", BATCH)
STALE_REPORTS = Table("silver", "stale_delivery_reports", BATCH)
SEEN_SCORES = Table("silver", "seen_scores", BATCH)
SEEN_DELIVERIES = Table("silver", "seen_deliveries", BATCH)

TRAINING_SET = Table("gold", "ml_delay_dataset", merge_rule=MergeRule(SHIPMENT_KEY))
DECISIONS = Table(
    "gold", "delivery_risk_decisions", merge_rule=MergeRule(SHIPMENT_KEY, in_place=True)
)
SOURCED_DECISIONS = Table("gold", "decisions_with_source")
DASHBOARD = Table("gold", "dashboard_panels")
LOGGED_DECISIONS = Table("gold", "logged_score_decisions")
OPEN_DECISIONS = Table("gold", "open_shipment_decisions")
REVIEW_LIST = Table("gold", "top_high_risk_decisions")
MODEL_RUNS = Table("gold", "model_runs")
FEATURE_IMPORTANCE = Table("gold", "feature_importance")
FOREST_NODES = Table("gold", "forest_nodes")
STREAMED_DECISIONS = Table("gold", "streamed_decisions", BATCH)
RISK_DISTRIBUTION = Table(
    "gold", "risk_distribution", merge_rule=MergeRule(("risk_category",))
)
ALERTS = Table(
    "gold",
    "high_risk_alerts",
    merge_rule=MergeRule(SHIPMENT_KEY, SCORE_ORDER, keep_first=True),
)
DAILY_DELIVERIES = Table(
    "gold", "daily_deliveries", merge_rule=MergeRule(("carrier", "report_date"))
)
SCORE_OUTCOMES = Table("gold", "score_outcomes", BATCH)

ALL_TABLES = tuple(
    value for value in list(globals().values()) if isinstance(value, Table)
)
