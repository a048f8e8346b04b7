WITH gold AS (SELECT * EXCLUDE (shipment_id) FROM $gold_ml_dataset),
silver AS (
    SELECT distance_km, shipment_weight_kg, avg_traffic_index, weather_severity_score,
        historical_delay_rate, avg_delay_days, is_weekend, is_peak_season, is_late
    FROM $silver_enrichment
), before_defaults AS (
    UNPIVOT (SELECT count(*) - count(if(NOT isnan(COLUMNS(*)::DOUBLE), 1, NULL)) FROM silver)
    ON COLUMNS(*) INTO NAME column_name VALUE silver_missing
), after_defaults AS (
    UNPIVOT (SELECT count(*) - count(if(NOT isnan(COLUMNS(*)::DOUBLE), 1, NULL)) FROM gold)
    ON COLUMNS(*) INTO NAME column_name VALUE gold_missing
)
SELECT *, (SELECT count(*) FROM shipments_raw) AS total_rows
FROM before_defaults JOIN after_defaults USING (column_name)
