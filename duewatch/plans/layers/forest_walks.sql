-- Every node that each scorable Gold row visits, with the feature that led there and its credit.
WITH RECURSIVE scorable AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *
    FROM $gold_ml_dataset
    WHERE distance_km IS NOT NULL AND NOT isnan(shipment_weight_kg)
        AND is_weekend IS NOT NULL AND is_peak_season IS NOT NULL
), visits AS (
    SELECT row_no, node_id AS root_id, node_id, depth, late_share,
        NULL::VARCHAR AS led_by, 0::DOUBLE AS credit
    FROM scorable JOIN forest_nodes ON depth = 0
    UNION ALL
    SELECT row_no, root_id, child.node_id, child.depth, child.late_share,
        here.split_feature, child.late_share - here.late_share
    FROM visits
    JOIN scorable USING (row_no)
    JOIN forest_nodes here USING (node_id)
    JOIN forest_nodes child ON child.node_id = CASE
        CASE here.split_feature
            WHEN 'distance_km' THEN distance_km
            WHEN 'shipment_weight_kg' THEN shipment_weight_kg
            WHEN 'avg_traffic_index' THEN avg_traffic_index
            WHEN 'weather_severity_score' THEN weather_severity_score
            WHEN 'historical_delay_rate' THEN historical_delay_rate
            WHEN 'avg_delay_days' THEN avg_delay_days
            WHEN 'is_weekend' THEN is_weekend
            WHEN 'is_peak_season' THEN is_peak_season
        END <= here.threshold
        WHEN true THEN here.left_id
        WHEN false THEN here.right_id
    END
    WHERE here.left_id IS NOT NULL AND here.right_id IS NOT NULL
)
SELECT row_no, shipment_id, is_late, root_id, depth, late_share, led_by, credit
FROM visits JOIN scorable USING (row_no)
