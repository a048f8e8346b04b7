-- Each version's latest score per shipment, where it is valid and the outcome is known.
SELECT model_version, shipment_id, date_trunc('month', scored_at)::DATE AS scored_month,
    delay_risk_score AS score, is_late
FROM (
    SELECT * FROM score_log
    QUALIFY row_number() OVER (
        PARTITION BY model_version, shipment_id ORDER BY scored_at DESC, score_id DESC
    ) = 1
)
JOIN $distinct_shipments USING (shipment_id)
WHERE delay_risk_score BETWEEN 0 AND 1 AND NOT isnan(delay_risk_score) AND is_late IS NOT NULL
