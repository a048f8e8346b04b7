WITH newest AS (
    SELECT city, weather_severity_score, weather_type AS dominant_weather_type
    FROM weather_reports
    WHERE observed_at IS NOT NULL AND weather_severity_score BETWEEN 0 AND 1
        AND NOT isnan(weather_severity_score)
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY observed_at DESC, report_id DESC) = 1
), under_way AS (
    SELECT * EXCLUDE (is_late, delay, is_open)
    FROM $distinct_shipments
    WHERE is_open AND origin_city IN (SELECT city FROM newest)
), earlier AS (
    WITH shipments_raw AS (FROM under_way)
    SELECT * FROM $delivery_risk_decisions
), fresh AS (
    WITH shipments_raw AS (FROM under_way), weather_risk AS (FROM newest)
    SELECT * FROM $delivery_risk_decisions
)
SELECT shipment_id, earlier.delay_risk_score AS old_score, earlier.risk_category AS old_category,
    fresh.delay_risk_score AS new_score, fresh.risk_category AS new_category,
    fresh.recommended_action
FROM earlier JOIN fresh USING (shipment_id)
WHERE earlier.risk_category <> fresh.risk_category
