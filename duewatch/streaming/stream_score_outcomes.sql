SELECT score_id, update_id, shipment_id, model_version,
    if(isnan(delay_risk_score), NULL, delay_risk_score) AS delay_risk_score, is_late
FROM (SELECT DISTINCT * FROM score_log)
JOIN $delivery_reports USING (shipment_id)
WHERE updated_at BETWEEN scored_at AND scored_at + INTERVAL 14 DAYS
