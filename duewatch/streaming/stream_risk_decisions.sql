-- Each update is scored as a shipment of its own, with the update's id as its id.
WITH undelivered AS (
    SELECT DISTINCT * FROM shipment_updates
    WHERE change_type <> 'delete' AND actual_delivery_date IS NULL
), shipments_raw AS (
    SELECT * REPLACE (update_id AS shipment_id) FROM undelivered
)
SELECT update_id, undelivered.shipment_id, delay_risk_score, risk_category, recommended_action
FROM undelivered
JOIN $delivery_risk_decisions decided ON decided.shipment_id = update_id
