WITH shipments_raw AS (SELECT * EXCLUDE (line_id) FROM $bronze_ingestion)
SELECT * FROM $delivery_risk_decisions
