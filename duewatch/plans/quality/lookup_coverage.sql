WITH s AS (SELECT DISTINCT * FROM shipments_raw),
gaps (table_name, first_key, second_key) AS (
    SELECT 'weather_risk', origin_city, NULL::VARCHAR
    FROM s ANTI JOIN weather_risk ON city = origin_city
    UNION ALL
    SELECT 'traffic_risk', origin_city, destination_city
    FROM s ANTI JOIN traffic_risk USING (origin_city, destination_city)
    UNION ALL
    SELECT 'carrier_reliability', carrier, NULL
    FROM s ANTI JOIN carrier_reliability USING (carrier)
)
SELECT table_name, first_key, second_key, count(*) AS shipments,
    count(*) / (SELECT count(*) FROM s) AS share
FROM gaps
GROUP BY table_name, first_key, second_key
