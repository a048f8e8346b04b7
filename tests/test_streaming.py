"""Tests that streaming output is independent of arrival order, micro-batching and restarts."""

import os
import random
from dataclasses import dataclass, field
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from duewatch.crosscheck import load_crosscheck_sql
from duewatch.jobs import JOBS
from duewatch.sources import inputs, tables
from duewatch.sources.warehouse import Warehouse
from duewatch.streaming.batches import prune_by_key_ranges, prune_by_serial_ranges
from duewatch.streaming.outcomes import stream_score_outcomes
from duewatch.streaming.scores import (
    alert_stream,
    stream_high_risk_alerts,
    stream_risk_distribution,
)
from tests.compare import assert_same_rows, expected_rows, run_sql
from tests.helpers import Stopped, collect_by_key, list_data_files, reopen_warehouse
from tests.made_up import NAN, NOON, land, score, update, write_tables

STREAMED_TABLES = {
    "stream_bronze_ingestion": ["shipment_lines"],
    "stream_shipment_state": ["shipment_updates"],
    "stream_risk_decisions": ["shipment_updates"],
    "stream_daily_deliveries": ["shipment_updates"],
    "stream_risk_distribution": ["score_log"],
    "stream_high_risk_alerts": ["score_log"],
    "stream_score_outcomes": ["score_log", "shipment_updates"],
}


@dataclass
class CrashingWarehouse(Warehouse):
    """Warehouse that crashes after a given number of writes, before the stream can checkpoint."""

    writes_allowed: int = 0
    started: count = field(default_factory=lambda: count(1))

    def write_batch(self, table, df, batch_id):
        write_number = next(self.started)
        if write_number <= self.writes_allowed:
            super().write_batch(table, df, batch_id)
        if write_number >= self.writes_allowed:
            raise Stopped


class Feed:
    """Input tables for a job, with streaming sources randomly ordered and split into four parts."""

    def __init__(self, data_dir, odd_tables, name):
        self.job, self.name = JOBS[name], name
        self.rows = {
            table: random.Random(5).sample(odd_tables[table], len(odd_tables[table]))
            for table in STREAMED_TABLES[name]
        }
        first_parts = {table: rows[0::4] for table, rows in self.rows.items()}
        self.folder = write_tables(data_dir, **odd_tables | first_parts)

    def land(self, part):
        for table, rows in self.rows.items():
            land(self.folder, table, rows[part::4])

    def run(self, warehouse):
        return self.job(warehouse.spark, self.folder, warehouse)

    def check(self, result_df):
        assert_same_rows(result_df, expected_rows(self.folder, self.name))


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_tolerates_compaction_and_crash_after_each_write(
    warehouse, tmp_path, odd_tables, name
):
    feed = Feed(tmp_path / "in", odd_tables, name)
    feed.check(feed.run(warehouse))

    feed.land(1)
    for writes in count(1):
        crashing_warehouse = reopen_warehouse(
            CrashingWarehouse(warehouse.spark, warehouse.root, writes_allowed=writes)
        )
        try:
            feed.check(feed.run(crashing_warehouse))
            break
        except StreamingQueryException as error:
            assert Stopped.__name__ in str(error)
    assert writes > 1

    warehouse = reopen_warehouse(warehouse)
    for part in (2, 3):
        for table in tables.ALL_TABLES:
            warehouse.compact(table)
        feed.land(part)
        feed.check(feed.run(warehouse))

    written_files = list_data_files(warehouse.root)
    feed.check(feed.run(warehouse))
    assert list_data_files(warehouse.root) == written_files


@pytest.fixture
def backlog(warehouse, tmp_path, odd_tables, monkeypatch):
    """Return a function that runs a stream once over three pending files, one per micro-batch."""

    def run(name):
        monkeypatch.setattr(inputs, "STREAM_BYTES_PER_CORE", 1)
        feed = Feed(tmp_path / "in", odd_tables, name)
        feed.land(1)
        feed.land(2)
        feed.check(feed.run(warehouse))
        return feed.folder

    return run


def test_streamed_lines_are_routed_to_bronze_or_quarantine(warehouse, backlog):
    data_dir = backlog("stream_bronze_ingestion")
    assert warehouse.batches(tables.STREAMED_SHIPMENTS) == [0, 1, 2]
    accepted_df = warehouse.read(tables.STREAMED_SHIPMENTS).drop(
        tables.BATCH, "received_at"
    )
    rejected_df = warehouse.read(tables.STREAMED_QUARANTINE).drop(tables.BATCH)
    assert_same_rows(accepted_df, expected_rows(data_dir, "bronze_ingestion"))
    assert_same_rows(rejected_df, expected_rows(data_dir, "bronze_rejected_lines"))
    silver_df = JOBS["silver_enrichment"](warehouse.spark, data_dir, warehouse)
    assert_same_rows(silver_df.select("shipment_id"), accepted_df.select("shipment_id"))


def test_stale_reports_are_quarantined_exactly_once(warehouse, backlog):
    data_dir = backlog("stream_daily_deliveries")
    stale_sql = f"SELECT update_id FROM ({load_crosscheck_sql('delivery_reports')}) WHERE is_stale"
    stale_df = warehouse.read(tables.STALE_REPORTS).select("update_id")
    assert_same_rows(stale_df, run_sql(data_dir, stale_sql))


def test_risk_distribution_drops_empty_categories_and_recomputes_last_scored_at(
    spark, warehouse, tmp_path
):
    def ingest_and_get_counts(*scores):
        land(tmp_path, "score_log", scores)
        counts_df = stream_risk_distribution(spark, str(tmp_path), warehouse)
        actual = collect_by_key(
            counts_df, "risk_category", "shipments", "last_scored_at"
        )
        return {
            key: (n, (time - NOON) / timedelta(hours=1))
            for key, (n, time) in actual.items()
        }

    assert ingest_and_get_counts(
        score(1, "a", 0.9, hour=1), score(2, "b", 0.9, hour=5)
    ) == {"High": (2, 5)}
    assert ingest_and_get_counts(score(3, "b", 0.1, hour=6)) == {
        "High": (1, 1),
        "Low": (1, 6),
    }
    assert ingest_and_get_counts(
        score(4, "a", 0.1, hour=2), score(5, "b", 0.5, hour=0)
    ) == {"Low": (2, 6)}


def test_out_of_order_high_risk_score_corrects_alert(spark, warehouse, tmp_path):
    def ingest_and_get_alerts(*scores):
        land(tmp_path, "score_log", scores)
        alerts_df = stream_high_risk_alerts(spark, str(tmp_path), warehouse)
        return collect_by_key(alerts_df, "shipment_id", "score_id")

    assert ingest_and_get_alerts(score(1, "a", 0.7, hour=5), score(2, "b", 0.69)) == {
        "a": 1
    }
    assert ingest_and_get_alerts(
        score(3, "a", None, hour=4), score(4, "a", 0.1, hour=9)
    ) == {"a": 3}
    assert ingest_and_get_alerts(score(5, "b", NAN), score(6, "c", 0.1)) == {
        "a": 3,
        "b": 5,
    }


def test_scores_join_to_outcomes_regardless_of_arrival_order(
    spark, warehouse, tmp_path
):
    def ingest_and_get_pairs(scores, updates):
        land(tmp_path, "score_log", scores)
        land(tmp_path, "shipment_updates", updates)
        pairs_df = stream_score_outcomes(spark, str(tmp_path), warehouse)
        return sorted((row.score_id, row.update_id) for row in pairs_df.collect())

    def make_deliveries(first_id, shipment_id):
        hours = (-0.001, 0, 14 * 24, 14 * 24 + 0.001)
        return [
            update(n, shipment_id, hour) for n, hour in enumerate(hours, start=first_id)
        ]

    assert ingest_and_get_pairs([score(1, "a", 0.5)], make_deliveries(20, "b")) == []
    actual = ingest_and_get_pairs(
        [score(2, "b", 0.5), score(1, "a", 0.5)], make_deliveries(10, "a")
    )
    assert actual == [(1, 11), (1, 12), (2, 21), (2, 22)]


def test_file_is_ingested_regardless_of_modification_time(spark, warehouse, tmp_path):
    land(tmp_path, "score_log", [score(1, "a", 0.9)])
    stream_high_risk_alerts(spark, str(tmp_path), warehouse)
    land(tmp_path, "score_log", [score(2, "b", 0.9)])
    os.utime(tmp_path / "score_log.parquet" / "001.parquet", (0, 0))
    assert stream_high_risk_alerts(spark, str(tmp_path), warehouse).count() == 2


def test_running_stream_picks_up_new_files(spark, warehouse, tmp_path):
    land(tmp_path, "score_log", [score(1, "a", 0.9)])
    query = alert_stream(
        warehouse, inputs.Inputs(spark, str(tmp_path)).stream("score_log")
    ).start()
    try:
        query.processAllAvailable()
        assert collect_by_key(
            warehouse.read(tables.ALERTS), "shipment_id", "score_id"
        ) == {"a": 1}
        land(tmp_path, "score_log", [score(2, "b", 0.9)])
        query.processAllAvailable()
        assert collect_by_key(
            warehouse.read(tables.ALERTS), "shipment_id", "score_id"
        ) == {"a": 1, "b": 2}
    finally:
        query.stop()


def test_serial_range_pruning_stays_selective_with_outlier_id(spark):
    history_df = spark.range(100_000)
    batch_df = spark.range(99_990, 100_500).union(spark.range(3, 4))
    retained_rows = prune_by_serial_ranges(history_df, batch_df, "id").collect()
    assert sorted(row.id for row in retained_rows) == [3, *range(99_990, 100_000)]
    assert prune_by_serial_ranges(history_df, batch_df.limit(0), "id").isEmpty()


def test_key_range_pruning_stays_selective_with_outlier_shipment_id(spark):
    def make_shipments(start, end):
        return spark.range(start, end).selectExpr(
            "format_string('SHP%010d', id) AS shipment_id"
        )

    null_id_df = spark.sql("SELECT CAST(NULL AS STRING) AS shipment_id")
    history_df = make_shipments(0, 52_000).union(null_id_df)

    def get_retained_ids(batch_df):
        return {
            row.shipment_id
            for row in prune_by_key_ranges(
                history_df, batch_df, "shipment_id"
            ).collect()
        }

    expected_ids = {f"SHP{number:010d}" for number in (3, *range(51_990, 52_000))}
    assert get_retained_ids(
        make_shipments(51_990, 52_500).union(make_shipments(3, 4))
    ) == expected_ids | {None}
    assert (
        get_retained_ids(null_id_df) == get_retained_ids(history_df.limit(0)) == {None}
    )
