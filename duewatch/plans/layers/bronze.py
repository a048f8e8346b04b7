"""Bronze layer: parse raw text lines into typed shipments and quarantine malformed lines."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    when,
)

from duewatch.functions.shipment import is_late
from duewatch.functions.values import any_of
from duewatch.operators.latest import latest_per_key
from duewatch.plans.layers.report import log_distribution
from duewatch.session import run_concurrently
from duewatch.sources import tables
from duewatch.sources.inputs import SHIPMENT_COLUMNS, Inputs
from duewatch.sources.warehouse import Warehouse

HEADER_PREFIX = "shipment_id|"
LINE_ORDER = ("received_at", "line_id")

# Validation regex and rejection reason for each data type. Spark's casts alone are too
# lenient: they accept "2024-9-8", "nan" and surrounding spaces.
FIELD_FORMATS = {
    "date": (r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "bad_date"),
    "bigint": (r"-?[0-9]{1,18}", "bad_distance"),
    "double": (r"-?[0-9]+(\.[0-9]+)?", "bad_weight"),
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding is_header, a rejection reason if any, and the 13 typed columns."""
    # Use a generator to split each line once; a plain column is re-evaluated per filter predicate.
    split_lines = lines.withColumn("_fields", explode(array(split("raw_line", r"\|"))))
    raw_cols = {
        name: get("_fields", index) for index, name in enumerate(SHIPMENT_COLUMNS)
    }
    typed_cols = {
        name: when(raw_cols[name] != "", raw_cols[name]).try_cast(dtype)
        for name, dtype in SHIPMENT_COLUMNS.items()
    }

    def is_malformed(name: str, pattern: str) -> Column:
        return (raw_cols[name] != "") & (
            ~raw_cols[name].rlike(rf"\A{pattern}\z") | typed_cols[name].isNull()
        )

    reason = when(~size("_fields").eqNullSafe(len(raw_cols)), "field_count")
    reason = reason.when(raw_cols["shipment_id"] == "", "missing_id")
    for dtype, (pattern, reason_code) in FIELD_FORMATS.items():
        violations = (
            is_malformed(name, pattern)
            for name in raw_cols
            if SHIPMENT_COLUMNS[name] == dtype
        )
        reason = reason.when(any_of(violations), reason_code)
    is_header = coalesce(col("raw_line").startswith(HEADER_PREFIX), lit(False))
    return split_lines.withColumns(
        {"is_header": is_header, "reason": reason, **typed_cols}
    ).drop("_fields")


def is_valid_shipment() -> Column:
    """True for a parsed line that contains a valid shipment."""
    return ~col("is_header") & isnull("reason")


def is_rejected() -> Column:
    """True for a parsed non-header line that failed validation."""
    return ~col("is_header") & isnotnull("reason")


def select_valid_shipments(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Select valid shipments from parsed lines, including line_id and any ``extra_cols``."""
    return parsed.filter(is_valid_shipment()).select(
        "line_id", *SHIPMENT_COLUMNS, *extra_cols
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected raw lines, each with the first validation rule it failed."""
    return parsed.filter(is_rejected()).select(
        "line_id", "file_name", "raw_line", "reason"
    )


def load_shipments(warehouse: Warehouse, shipments: DataFrame) -> DataFrame:
    """Overwrite the Bronze table with typed shipments and log the is_late distribution."""
    bronze = warehouse.overwrite(tables.SHIPMENTS, shipments)
    log_distribution("Bronze shipments", bronze, is_late().alias("is_late"))
    return bronze


def write_quarantine(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    """Overwrite the quarantine table. Rejects are rare, so rebalance to avoid small files."""
    return warehouse.overwrite(
        tables.QUARANTINE, rejected_lines(parsed).hint("rebalance")
    )


def ingest_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the Bronze and quarantine tables from raw lines and return the shipments.

    Each write scans the lines separately, which is cheaper than caching an arbitrarily large input.
    """
    parsed = parse_lines(lines)
    shipments, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: load_shipments(warehouse, select_valid_shipments(parsed)),
            lambda: write_quarantine(warehouse, parsed),
        ],
    )
    return shipments


def read_latest_streamed_shipments(warehouse: Warehouse) -> DataFrame | None:
    """Return the latest valid streamed record per shipment, or None if the stream has not run."""
    if not warehouse.exists(tables.STREAMED_SHIPMENTS):
        return None
    streamed = warehouse.read(tables.STREAMED_SHIPMENTS)
    return latest_per_key(streamed, ["shipment_id"], LINE_ORDER).select(
        *SHIPMENT_COLUMNS
    )


def read_bronze(warehouse: Warehouse) -> DataFrame | None:
    """Read all batch-loaded, streamed and upserted Bronze rows, with source and last_update_id.

    Until the change feed is merged, only lines ingested by both batch and stream are deduplicated.
    Afterwards each shipment has one row, by precedence: feed, latest streamed line, batch load.
    """
    source_dfs = []
    if warehouse.exists(tables.SHIPMENTS):
        stored = warehouse.read(tables.SHIPMENTS)
        is_from_files = "line_id" in stored.columns
        source_dfs.append(
            stored.withColumn("source", lit("files" if is_from_files else "export"))
        )
    if warehouse.exists(tables.STREAMED_SHIPMENTS):
        streamed = warehouse.read(tables.STREAMED_SHIPMENTS)
        if (feed_keys := warehouse.merged_keys(tables.SHIPMENTS)) is not None:
            streamed = read_latest_streamed_shipments(warehouse).join(
                feed_keys, "shipment_id", "left_anti"
            )
            source_dfs[0] = source_dfs[0].join(streamed, "shipment_id", "left_anti")
        elif source_dfs and is_from_files:
            streamed = streamed.join(stored, "line_id", "left_anti")
        source_dfs.append(streamed.withColumn("source", lit("files")))
    if not source_dfs:
        return None

    bronze = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), source_dfs
    )
    if "last_update_id" not in bronze.columns:
        bronze = bronze.withColumn("last_update_id", lit(None).cast("bigint"))
    source = when(isnotnull("last_update_id"), "feed").otherwise(col("source"))
    return bronze.select(*SHIPMENT_COLUMNS, source.alias("source"), "last_update_id")


def get_bronze_shipments(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Return the warehouse's Bronze shipments, falling back to the export if Bronze is absent."""
    bronze = read_bronze(warehouse)
    return (
        inputs.read("shipments_raw")
        if bronze is None
        else bronze.select(*SHIPMENT_COLUMNS)
    )


def bronze_ingestion(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest raw lines into the Bronze table and quarantine the malformed ones."""
    lines = Inputs(spark, data_dir).read_verified("shipment_lines")
    return ingest_lines(warehouse or Warehouse.scratch(spark), lines)


def bronze_rejected_lines(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine malformed lines with a rejection reason so they can be fixed upstream."""
    lines = Inputs(spark, data_dir).read_verified("shipment_lines")
    return write_quarantine(warehouse or Warehouse.scratch(spark), parse_lines(lines))
