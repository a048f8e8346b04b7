WITH silver AS $silver_enrichment,
gold AS $gold_ml_dataset,
decisions AS MATERIALIZED $delivery_risk_decisions,
checks (check_name, observed, expected) AS (
    SELECT 'silver_rows', (SELECT count(*) FROM silver), (SELECT count(*) FROM shipments_raw)
    UNION ALL
    SELECT 'gold_rows', (SELECT count(*) FROM gold), (SELECT count(*) FROM silver)
    UNION ALL
    SELECT 'gold_late_rows', (SELECT count(*) FROM gold WHERE is_late = 1), count(*)
    FROM shipments_raw
    WHERE actual_delivery_date > expected_delivery_date
    UNION ALL
    SELECT 'gold_lookup_nulls', count(*), 0
    FROM gold
    WHERE (isnan(avg_traffic_index) OR isnan(weather_severity_score)
        OR isnan(historical_delay_rate) OR isnan(avg_delay_days)) IS NOT FALSE
    UNION ALL
    SELECT 'decision_rows', count(*), (SELECT count(*) FROM gold) FROM decisions
    UNION ALL
    SELECT 'decision_ids', count(DISTINCT shipment_id), count(*) FROM decisions
    UNION ALL
    SELECT 'decision_scores', count(*) FILTER (delay_risk_score BETWEEN 0 AND 1
        AND NOT isnan(delay_risk_score)), count(*)
    FROM decisions
)
SELECT *, observed = expected AS passed FROM checks
