SELECT line_id,
    f[1] AS shipment_id,
    try_cast(f[2] AS DATE) AS order_date,
    try_cast(f[3] AS DATE) AS expected_delivery_date,
    try_cast(f[4] AS DATE) AS actual_delivery_date,
    nullif(f[5], '') AS origin_city,
    nullif(f[6], '') AS destination_city,
    nullif(f[7], '') AS origin_state,
    nullif(f[8], '') AS destination_state,
    try_cast(f[9] AS BIGINT) AS distance_km,
    nullif(f[10], '') AS carrier,
    nullif(f[11], '') AS shipping_mode,
    try_cast(f[12] AS DOUBLE) AS shipment_weight_kg,
    nullif(f[13], '') AS delivery_status
FROM $parsed_lines
WHERE NOT is_header AND reason IS NULL
