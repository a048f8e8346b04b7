WITH scored AS (
    SELECT * REPLACE (if(isnan(delay_risk_score), NULL, delay_risk_score) AS delay_risk_score)
    FROM score_log
)
SELECT shipment_id, score_id, scored_at, model_version, delay_risk_score, recommended_action
FROM $risk_bands
WHERE risk_category = 'High'
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY scored_at, score_id) = 1
