SELECT shipment_id, risk_category, recommended_action
FROM $current_decisions
WHERE risk_category <> 'Low'
