SELECT shipment_id, delay_risk_score, recommended_action
FROM $current_decisions
WHERE risk_category = 'High'
ORDER BY delay_risk_score DESC NULLS LAST, shipment_id
LIMIT 15
