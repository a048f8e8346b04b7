WITH scored AS (
    SELECT * FROM score_log
    WHERE model_version IN ('v1', 'v2')
    QUALIFY row_number() OVER (
        PARTITION BY model_version, shipment_id ORDER BY scored_at DESC, score_id DESC
    ) = 1
), pairs AS (
    SELECT shipment_id,
        coalesce(max(risk_category) FILTER (model_version = 'v1'), 'Unscored') AS v1_category,
        coalesce(max(risk_category) FILTER (model_version = 'v2'), 'Unscored') AS v2_category
    FROM $risk_bands
    GROUP BY shipment_id
)
SELECT v1_category, v2_category, count(*) AS shipments, avg(is_late) AS actual_delay_rate
FROM pairs
LEFT JOIN $distinct_shipments USING (shipment_id)
GROUP BY ALL
