SELECT count(DISTINCT shipment_id) AS total_shipments FROM score_log
