"""Input table schemas, with batch and streaming readers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SHIPMENT_COLUMNS = {
    "shipment_id": "string",
    "order_date": "date",
    "expected_delivery_date": "date",
    "actual_delivery_date": "date",
    "origin_city": "string",
    "destination_city": "string",
    "origin_state": "string",
    "destination_state": "string",
    "distance_km": "bigint",
    "carrier": "string",
    "shipping_mode": "string",
    "shipment_weight_kg": "double",
    "delivery_status": "string",
}

# A route connects two cities and a lane connects two states; both are directional.
ROUTE = ("origin_city", "destination_city")
LANE = ("origin_state", "destination_state")

# Ordering columns that determine a shipment's latest update or score.
UPDATE_ORDER = ("updated_at", "update_id")
SCORE_ORDER = ("scored_at", "score_id")

SCHEMAS = {
    "shipments_raw": SHIPMENT_COLUMNS,
    "shipment_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp_ntz",
        "raw_line": "string",
    },
    "shipment_updates": {
        "update_id": "bigint",
        "change_type": "string",
        "updated_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **SHIPMENT_COLUMNS,
    },
    "score_log": {
        "score_id": "bigint",
        "shipment_id": "string",
        "model_version": "string",
        "scored_at": "timestamp_ntz",
        "delay_risk_score": "double",
    },
    "weather_reports": {
        "report_id": "bigint",
        "city": "string",
        "observed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "weather_severity_score": "double",
        "weather_type": "string",
    },
    "weather_risk": {
        "city": "string",
        "weather_severity_score": "double",
        "dominant_weather_type": "string",
    },
    "traffic_risk": {
        "origin_city": "string",
        "destination_city": "string",
        "avg_traffic_index": "double",
    },
    "carrier_reliability": {
        "carrier": "string",
        "historical_delay_rate": "double",
        "avg_delay_days": "double",
    },
    "forest_nodes": {
        "node_id": "bigint",
        "tree_no": "int",
        "depth": "int",
        "split_feature": "string",
        "threshold": "double",
        "left_id": "bigint",
        "right_id": "bigint",
        "late_share": "double",
    },
    "spare_capacity": {
        "offer_id": "bigint",
        "carrier": "string",
        "origin_state": "string",
        "destination_state": "string",
        "spare_slots": "int",
    },
    "tariffs": {
        "origin_state": "string",
        "destination_state": "string",
        "late_cost": "bigint",
        "change_fee": "bigint",
    },
    "stakeholder_questions": {"question_no": "bigint", "question": "string"},
}

# Micro-batch input limit per core, so that a backlog is processed in bounded batches.
STREAM_BYTES_PER_CORE = 128 * 2**20

# With the default maxFileAge, a stream silently skips files over a week older than the newest seen.
STREAM_FILE_AGE = "36500d"


class MissingColumnError(ValueError):
    """Raised when an input table is missing a declared column."""


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables stored at ``<folder>/<table>.parquet``, as a file or directory."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema. No file is opened until an action runs."""
        return self.spark.read.schema(get_schema_ddl(table)).parquet(self._path(table))

    def read_verified(self, table: str) -> DataFrame:
        """Read the table, raising on missing columns, which would otherwise read as all null."""
        actual_columns = self.spark.read.parquet(self._path(table)).columns
        if missing_columns := [
            name for name in SCHEMAS[table] if name not in actual_columns
        ]:
            raise MissingColumnError(
                f"{table} lacks the columns {', '.join(missing_columns)}"
            )
        return self.read(table)

    def stream(self, table: str) -> DataFrame:
        """Read the table's existing and new files as a stream, oldest first."""
        path = self._path(table)
        max_batch_bytes = (
            STREAM_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        # The file source rejects a single-file path, but accepts a glob pattern that matches it.
        return (
            self.spark.readStream.schema(get_schema_ddl(table))
            .option("maxBytesPerTrigger", max_batch_bytes)
            .option("maxFileAge", STREAM_FILE_AGE)
            .parquet(f"{path[:-1]}[{path[-1]}]")
        )

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


def get_schema_ddl(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )
