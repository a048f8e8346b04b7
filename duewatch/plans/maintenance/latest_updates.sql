SELECT * FROM shipment_updates
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC, update_id DESC) = 1
