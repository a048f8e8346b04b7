WITH bronze AS MATERIALIZED $bronze_from_all_sources
SELECT shipment_id, source, decided.* EXCLUDE (shipment_id)
FROM bronze JOIN (
    WITH shipments_raw AS (SELECT * EXCLUDE (source) FROM bronze)
    SELECT * FROM $delivery_risk_decisions
) decided USING (shipment_id)
