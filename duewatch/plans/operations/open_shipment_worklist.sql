SELECT origin_city,
    (row_number() OVER (
        PARTITION BY origin_city ORDER BY delay_risk_score DESC NULLS LAST, shipment_id
    ))::INTEGER AS priority,
    shipment_id, delay_risk_score, risk_category, recommended_action
FROM $distinct_shipments
JOIN $current_decisions USING (shipment_id)
WHERE is_open AND origin_city IS NOT NULL AND risk_category <> 'Low'
QUALIFY priority <= 10
