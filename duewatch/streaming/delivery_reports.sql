-- Each update that reports a delivery with a known outcome, once.
SELECT DISTINCT *, (actual_delivery_date > expected_delivery_date)::INTEGER AS is_late,
    received_at > updated_at + INTERVAL 72 HOURS AS is_stale
FROM shipment_updates
WHERE change_type <> 'delete' AND delivery_status = 'Delivered' AND is_late IS NOT NULL
