SELECT shipment_id,
    concat_ws(',',
        CASE WHEN distance_km IS NULL THEN 'distance_km' END,
        CASE WHEN isnan(shipment_weight_kg) IS NOT FALSE THEN 'shipment_weight_kg' END,
        CASE WHEN expected_delivery_date IS NULL THEN 'is_weekend' END,
        CASE WHEN order_date IS NULL THEN 'is_peak_season' END
    ) AS missing_features,
    count(*) AS row_count
FROM shipments_raw
WHERE missing_features <> ''
GROUP BY ALL
