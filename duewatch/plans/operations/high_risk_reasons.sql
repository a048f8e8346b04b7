WITH high AS (
    SELECT DISTINCT shipment_id, delay_risk_score
    FROM $delivery_risk_decisions
    WHERE risk_category = 'High'
), roots AS (
    SELECT late_share FROM forest_nodes WHERE depth = 0
), moves AS (
    SELECT DISTINCT shipment_id, root_id, depth, led_by AS feature, credit
    FROM $forest_walks
    SEMI JOIN high USING (shipment_id)
), candidates AS (
    SELECT *, unnest((SELECT list(feature) FROM $feature_names)) AS feature FROM high
)
SELECT shipment_id, delay_risk_score, (SELECT avg(late_share) FROM roots) AS base_score,
    feature AS top_feature,
    coalesce(sum(credit), 0) / (SELECT count(*) FROM roots) AS top_contribution
FROM candidates LEFT JOIN moves USING (shipment_id, feature)
GROUP BY shipment_id, delay_risk_score, feature
QUALIFY row_number() OVER (
    PARTITION BY shipment_id
    ORDER BY round(coalesce(sum(credit), 0) / (SELECT count(*) FROM roots), 9) DESC, feature
) = 1
