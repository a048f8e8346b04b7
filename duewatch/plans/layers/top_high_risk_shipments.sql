SELECT *
FROM $delivery_risk_decisions
WHERE risk_category = 'High'
ORDER BY round(delay_risk_score, 9) DESC, shipment_id
LIMIT 20
