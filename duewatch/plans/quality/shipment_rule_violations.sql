WITH judged AS (
    SELECT shipment_id, unnest([
        {rule: 'missing_value', broken: order_date IS NULL OR expected_delivery_date IS NULL
            OR origin_city IS NULL OR destination_city IS NULL OR origin_state IS NULL
            OR destination_state IS NULL OR distance_km IS NULL OR carrier IS NULL
            OR shipping_mode IS NULL OR shipment_weight_kg IS NULL OR delivery_status IS NULL},
        {rule: 'repeated_id', broken: copy_no > 1},
        {rule: 'same_city', broken: origin_city = destination_city},
        {rule: 'lead_time', broken: expected_delivery_date - order_date NOT BETWEEN 2 AND 6},
        {rule: 'delivered_before_order', broken: actual_delivery_date < order_date},
        {rule: 'distance', broken: distance_km NOT BETWEEN 100 AND 2200},
        {rule: 'weight', broken: isnan(shipment_weight_kg)
            OR shipment_weight_kg NOT BETWEEN 1 AND 50},
        {rule: 'mode', broken: shipping_mode NOT IN ('Road', 'Air')}
    ], recursive := true)
    FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id) AS copy_no FROM shipments_raw)
)
SELECT rule, count(*) FILTER (broken) AS violations, min(shipment_id) FILTER (broken) AS example_id
FROM unnest([
    'missing_value', 'repeated_id', 'same_city', 'lead_time', 'delivered_before_order',
    'distance', 'weight', 'mode'
]) rules (rule)
LEFT JOIN judged USING (rule)
GROUP BY rule
