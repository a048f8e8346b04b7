SELECT shipment_id, delay_risk_score, risk_category, recommended_action, is_late
FROM $current_decisions
LEFT JOIN $distinct_shipments USING (shipment_id)
