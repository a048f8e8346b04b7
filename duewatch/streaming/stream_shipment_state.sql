SELECT shipment_id, update_id, updated_at, carrier, delivery_status,
    (actual_delivery_date > expected_delivery_date)::INTEGER AS is_late
FROM $latest_updates
WHERE change_type <> 'delete'
