SELECT 'bronze' AS layer, 'is_late' AS flag,
    (actual_delivery_date > expected_delivery_date)::INTEGER AS flag_value, count(*) AS row_count
FROM shipments_raw
GROUP BY flag_value
UNION ALL
SELECT 'silver', 'is_weekend', is_weekend, count(*) FROM $silver_enrichment GROUP BY is_weekend
UNION ALL
SELECT 'gold', 'is_late', is_late, count(*) FROM $gold_ml_dataset GROUP BY is_late
