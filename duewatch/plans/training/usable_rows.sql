-- The distinct Gold rows without null, NaN or infinity.
SELECT DISTINCT *
FROM $gold_ml_dataset
WHERE isfinite(COLUMNS(* EXCLUDE (shipment_id))::DOUBLE)
