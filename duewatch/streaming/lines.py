"""Streaming ingestion of raw shipment lines into the Bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import DataStreamWriter

from duewatch.plans.layers.bronze import (
    select_valid_shipments,
    is_valid_shipment,
    is_rejected,
    parse_lines,
    rejected_lines,
)
from duewatch.session import run_concurrently
from duewatch.sources.inputs import Inputs
from duewatch.sources.tables import FILE_LEDGER, STREAMED_QUARANTINE, STREAMED_SHIPMENTS
from duewatch.sources.warehouse import Warehouse
from duewatch.streaming.batches import (
    merge_running_totals,
    cached,
    run_available_now,
    for_each_batch,
)


def ingestion_stream(warehouse: Warehouse, lines: DataFrame) -> DataStreamWriter:
    """Append valid shipments to Bronze, quarantine malformed lines and count both per file."""

    def process_batch(parsed_df: DataFrame, batch_id: int) -> None:
        accepted_df = select_valid_shipments(parsed_df, "received_at")
        rejected_df = rejected_lines(parsed_df).hint("rebalance")
        file_stats = parsed_df.groupBy("file_name").agg(
            count_if("is_header").alias("header_lines"),
            count_if(is_valid_shipment()).alias("accepted_lines"),
            count_if(is_rejected()).alias("rejected_lines"),
            F.max("received_at").alias("last_received_at"),
        )
        writes = [
            lambda: warehouse.write_batch(STREAMED_SHIPMENTS, accepted_df, batch_id),
            lambda: warehouse.write_batch(STREAMED_QUARANTINE, rejected_df, batch_id),
            lambda: merge_running_totals(
                warehouse, FILE_LEDGER, file_stats, batch_id, last_received_at=F.max
            ),
        ]
        with cached(parsed_df):
            run_concurrently(warehouse.spark, writes)

    return for_each_batch(parse_lines(lines), warehouse, "ingestion", process_batch)


def stream_bronze_ingestion(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest the lines that have landed since the last run and return the full file ledger."""
    warehouse = warehouse or Warehouse.scratch(spark)
    run_available_now(
        ingestion_stream(warehouse, Inputs(spark, data_dir).stream("shipment_lines"))
    )
    return warehouse.read(FILE_LEDGER)
