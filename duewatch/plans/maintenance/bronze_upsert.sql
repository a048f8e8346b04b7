SELECT DISTINCT *, NULL::BIGINT AS last_update_id
FROM shipments_raw ANTI JOIN shipment_updates USING (shipment_id)
UNION ALL
SELECT * EXCLUDE (update_id, change_type, updated_at, received_at), update_id
FROM $latest_updates
WHERE change_type <> 'delete'
