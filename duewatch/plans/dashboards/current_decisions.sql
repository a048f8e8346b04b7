-- Each shipment's latest logged score, with its category and action.
WITH scored AS (
    SELECT shipment_id, scored_at,
        if(isnan(delay_risk_score), NULL, delay_risk_score) AS delay_risk_score
    FROM score_log
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT * FROM $risk_bands
