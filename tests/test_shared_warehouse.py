"""Tests that consecutive jobs on one warehouse share the same Bronze data and serving model."""

from pyspark.sql.functions import isnull

from duewatch.models.classifiers import load_classifier
from duewatch.models.saved import ModelFolder
from duewatch.plans.dashboards.current import FOREST
from duewatch.plans.dashboards.panels import (
    dashboard_risk_distribution,
    risk_distribution,
)
from duewatch.plans.layers.bronze import bronze_ingestion, read_bronze
from duewatch.plans.layers.decisions import compute_decisions, score_shipments
from duewatch.plans.layers.gold import gold_ml_dataset, training_rows
from duewatch.plans.layers.silver import Lookups, silver_enrichment
from duewatch.plans.maintenance.all_sources import all_sources_to_decisions
from duewatch.plans.maintenance.change_feed import (
    bronze_upsert,
    gold_incremental_refresh,
)
from duewatch.plans.maintenance.rescoring import weather_refresh_rescoring
from duewatch.plans.operations.network import lane_delay_rollup, compute_lane_rollup
from duewatch.plans.operations.reasons import high_risk_reasons
from duewatch.plans.training.rollout import forest_rollout
from duewatch.sources import tables
from duewatch.sources.inputs import SHIPMENT_COLUMNS, Inputs
from duewatch.streaming.lines import stream_bronze_ingestion
from duewatch.streaming.updates import stream_risk_decisions
from tests.compare import assert_same_rows, expected_rows
from tests.made_up import NOON, make_rows, write_tables

SCORE_COLUMNS = ["shipment_id", "delay_risk_score"]


def test_batch_streamed_and_upserted_shipments_propagate_to_gold(
    spark, warehouse, odd_dir
):
    batch_df = warehouse.overwrite(
        tables.SHIPMENTS, Inputs(spark, odd_dir).read("shipments_raw")
    )
    gold_ml_dataset(spark, odd_dir, warehouse)
    stream_bronze_ingestion(spark, odd_dir, warehouse)
    streamed_count = expected_rows(odd_dir, "bronze_ingestion").num_rows
    assert (
        silver_enrichment(spark, odd_dir, warehouse).count()
        == batch_df.count() + streamed_count
    )

    expected = expected_rows(odd_dir, "bronze_from_all_sources").select(
        list(SHIPMENT_COLUMNS)
    )
    assert_same_rows(
        bronze_upsert(spark, odd_dir, warehouse).drop("last_update_id"), expected
    )
    warehouse.compact(tables.SHIPMENTS)
    assert_same_rows(
        bronze_upsert(spark, odd_dir, warehouse).drop("last_update_id"), expected
    )

    silver_df = silver_enrichment(spark, odd_dir, warehouse)
    gold_incremental_refresh(spark, odd_dir, warehouse)
    assert_same_rows(silver_df.select(*SHIPMENT_COLUMNS), expected)
    assert_same_rows(warehouse.read(tables.TRAINING_SET), training_rows(silver_df))
    assert_same_rows(
        lane_delay_rollup(spark, odd_dir, warehouse), compute_lane_rollup(silver_df)
    )


def test_lines_are_deduplicated_across_batch_and_stream_ingestion(
    spark, warehouse, odd_dir
):
    batch_df = bronze_ingestion(spark, odd_dir, warehouse).drop("line_id")
    stream_bronze_ingestion(spark, odd_dir, warehouse)
    assert_same_rows(read_bronze(warehouse).select(*SHIPMENT_COLUMNS), batch_df)
    decisions_df = all_sources_to_decisions(spark, odd_dir, warehouse)
    assert_same_rows(decisions_df, expected_rows(odd_dir, "all_sources_to_decisions"))


def test_all_jobs_score_with_new_model_after_rollout(
    spark, warehouse, odd_tables, tmp_path
):
    unchanged_weather = make_rows(
        "weather_reports", (1, "Alder", NOON, NOON, 0.9, "Storm")
    )
    data_dir = write_tables(
        tmp_path / "in", **odd_tables | {"weather_reports": unchanged_weather}
    )
    inputs = Inputs(spark, data_dir)
    rollout_df = forest_rollout(spark, data_dir, warehouse)

    model = load_classifier(ModelFolder.of(warehouse).serving_forest)
    new_df = spark.createDataFrame(
        compute_decisions(warehouse.read(tables.TRAINING_SET), model).toArrow()
    )
    old_df = spark.createDataFrame(expected_rows(data_dir, "delivery_risk_decisions"))
    for column, decisions_df in (("old_score", old_df), ("new_score", new_df)):
        scores_df = rollout_df.select("shipment_id", column).toDF(*SCORE_COLUMNS)
        assert_same_rows(scores_df, decisions_df.select(SCORE_COLUMNS).distinct())
    assert_same_rows(warehouse.read(tables.DECISIONS), new_df)
    fingerprints = [
        run.params.get("fingerprint")
        for run in warehouse.read(tables.MODEL_RUNS).collect()
    ]
    assert warehouse.written_by(tables.DECISIONS) in fingerprints
    panel_df = dashboard_risk_distribution(
        spark, data_dir, warehouse, decided_by=FOREST
    )
    assert_same_rows(panel_df, risk_distribution(new_df))

    high_risk_df = (
        new_df.filter("risk_category = 'High'").select(SCORE_COLUMNS).distinct()
    )
    assert_same_rows(
        high_risk_reasons(spark, data_dir, warehouse).select(SCORE_COLUMNS),
        high_risk_df,
    )
    updates_df = (
        inputs.read("shipment_updates")
        .distinct()
        .filter(isnull("actual_delivery_date"))
    )
    expected_df = score_shipments(
        updates_df.filter("change_type <> 'delete'"), Lookups.of(inputs), model
    )
    streamed_df = stream_risk_decisions(spark, data_dir, warehouse)
    assert_same_rows(
        streamed_df.select(SCORE_COLUMNS), expected_df.select(SCORE_COLUMNS)
    )

    assert weather_refresh_rescoring(spark, data_dir, warehouse).isEmpty()
    warehouse.overwrite(tables.DECISIONS, old_df, written_by="another")
    assert weather_refresh_rescoring(spark, data_dir, warehouse).isEmpty()
    assert_same_rows(warehouse.read(tables.DECISIONS), new_df)
