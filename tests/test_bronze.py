"""Test parsing and ingestion of raw lines into Bronze. The malformed lines here are synthetic."""

import logging

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duewatch.plans.layers.bronze import (
    select_valid_shipments,
    bronze_ingestion,
    parse_lines,
)
from duewatch.sources import tables
from duewatch.sources.inputs import SHIPMENT_COLUMNS, MissingColumnError
from tests.compare import assert_same_rows, expected_rows
from tests.helpers import collect_by_key
from tests.made_up import to_raw_line, make_df, line, make_shipment, write_tables

VALID_LINE = to_raw_line(make_shipment())


def make_line(**fields) -> str:
    return to_raw_line(make_shipment() | fields)


REJECT_REASONS = {
    VALID_LINE: None,
    "S1" + "|" * 12: None,
    make_line(order_date="2024-02-29"): None,
    make_line(order_date="0001-01-01"): None,
    make_line(distance_km="-" + "9" * 18): None,
    make_line(shipment_weight_kg="-007"): None,
    make_line(shipment_id=" "): None,
    None: "field_count",
    "": "field_count",
    VALID_LINE + "|": "field_count",
    VALID_LINE.replace("|", ","): "field_count",
    make_line(shipment_id="", order_date="x"): "missing_id",
    make_line(order_date="2023-02-29", distance_km="x"): "bad_date",
    make_line(order_date="0000-01-01"): "bad_date",
    make_line(expected_delivery_date="2024-3-7"): "bad_date",
    make_line(actual_delivery_date="2024-03-07 00:00:00"): "bad_date",
    make_line(actual_delivery_date="2024-03-07\n"): "bad_date",
    make_line(distance_km="1" * 19, shipment_weight_kg="x"): "bad_distance",
    make_line(distance_km="+5"): "bad_distance",
    make_line(distance_km=" 5"): "bad_distance",
    make_line(distance_km="٥"): "bad_distance",
    make_line(shipment_weight_kg="NaN"): "bad_weight",
    make_line(shipment_weight_kg="1e3"): "bad_weight",
    make_line(shipment_weight_kg="5."): "bad_weight",
    make_line(shipment_weight_kg=".5"): "bad_weight",
}


def test_reject_reason_is_first_failed_rule(spark):
    lines_df = make_df(
        spark, "shipment_lines", [line(*entry) for entry in enumerate(REJECT_REASONS)]
    )
    assert collect_by_key(parse_lines(lines_df), "raw_line", "reason") == REJECT_REASONS


def test_valid_shipments_round_trip_through_raw_lines(spark):
    shipments = [
        make_shipment("S1"),
        make_shipment(
            "S2", origin_city=" alder ", carrier='"Swift"', shipment_weight_kg=-0.25
        ),
        dict.fromkeys(SHIPMENT_COLUMNS) | {"shipment_id": "S3"},
    ]
    lines = [line(n, to_raw_line(row)) for n, row in enumerate(shipments)]
    valid_df = select_valid_shipments(
        parse_lines(make_df(spark, "shipment_lines", lines))
    )
    assert_same_rows(
        valid_df.drop("line_id"), make_df(spark, "shipments_raw", shipments)
    )


def test_ingestion_logs_row_counts_and_skips_headers(
    spark, warehouse, tmp_path, caplog
):
    raw_lines = [
        "shipment_id|cut off",
        VALID_LINE,
        VALID_LINE,
        make_line(actual_delivery_date="2024-03-09"),
        "?",
    ]
    data_dir = write_tables(
        tmp_path, shipment_lines=[line(*entry) for entry in enumerate(raw_lines)]
    )
    with caplog.at_level(logging.INFO, "duewatch"):
        bronze_ingestion(spark, data_dir, warehouse)
    assert (
        "3 rows, [{'is_late': False, 'rows': 2}, {'is_late': True, 'rows': 1}]"
        in caplog.text
    )
    assert collect_by_key(warehouse.read(tables.QUARANTINE), "line_id", "reason") == {
        4: "field_count"
    }


def test_ingestion_is_idempotent(spark, warehouse, odd_dir):
    bronze_ingestion(spark, odd_dir, warehouse)
    bronze_ingestion(spark, odd_dir, warehouse)
    assert_same_rows(
        warehouse.read(tables.SHIPMENTS), expected_rows(odd_dir, "bronze_ingestion")
    )
    expected_rejects = expected_rows(odd_dir, "bronze_rejected_lines")
    assert_same_rows(warehouse.read(tables.QUARANTINE), expected_rejects)


def test_ingestion_raises_on_missing_columns(spark, warehouse, tmp_path):
    pq.write_table(pa.table({"line_id": [1]}), tmp_path / "shipment_lines.parquet")
    with pytest.raises(MissingColumnError, match="file_name, received_at, raw_line"):
        bronze_ingestion(spark, str(tmp_path), warehouse)
