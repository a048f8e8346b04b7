-- The difference between Gold as it was and Gold rebuilt from the merged Bronze table.
WITH old_gold AS (SELECT DISTINCT * FROM $gold_ml_dataset),
merged AS (SELECT * EXCLUDE (last_update_id) FROM $bronze_upsert),
new_gold AS (WITH shipments_raw AS (FROM merged) SELECT * FROM $gold_ml_dataset)
SELECT if(shipment_id IN (SELECT shipment_id FROM old_gold), 'update', 'insert') AS change_kind, *
FROM (FROM new_gold EXCEPT FROM old_gold)
UNION ALL
SELECT 'delete', * FROM old_gold ANTI JOIN new_gold USING (shipment_id)
