-- Each shipment once, with its outcome and whether it is still open.
SELECT DISTINCT *,
    (actual_delivery_date > expected_delivery_date)::INTEGER AS is_late,
    (actual_delivery_date - expected_delivery_date)::INTEGER AS delay,
    actual_delivery_date IS NULL AND delivery_status IS DISTINCT FROM 'Cancelled' AS is_open
FROM shipments_raw
