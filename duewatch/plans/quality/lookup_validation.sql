WITH numbers (table_name, first_key, second_key, column_name, value, low, high) AS (
    SELECT 'weather_risk', city, NULL::VARCHAR, 'weather_severity_score',
        weather_severity_score, 0::DOUBLE, 1::DOUBLE
    FROM weather_risk
    UNION ALL
    SELECT 'traffic_risk', origin_city, destination_city, 'avg_traffic_index',
        avg_traffic_index, 0.2, 1
    FROM traffic_risk
    UNION ALL
    SELECT 'carrier_reliability', carrier, NULL, 'historical_delay_rate',
        historical_delay_rate, 0, 1
    FROM carrier_reliability
    UNION ALL
    SELECT 'carrier_reliability', carrier, NULL, 'avg_delay_days',
        avg_delay_days, 0, 'Infinity'::DOUBLE
    FROM carrier_reliability
), keys (table_name, first_key, second_key, column_name) AS (
    SELECT 'weather_risk', city, NULL::VARCHAR, 'city' FROM weather_risk
    UNION ALL
    SELECT 'traffic_risk', origin_city, destination_city, 'origin_city' FROM traffic_risk
    UNION ALL
    SELECT 'carrier_reliability', carrier, NULL, 'carrier' FROM carrier_reliability
)
SELECT table_name, first_key, second_key, column_name,
    if(value IS NULL OR isnan(value), 'missing', 'out_of_range') AS problem
FROM numbers
WHERE value IS NULL OR isnan(value) OR value < low OR value > high
UNION ALL
SELECT 'weather_risk', city, NULL, 'dominant_weather_type',
    if(dominant_weather_type IS NULL, 'missing', 'unknown_type')
FROM weather_risk
WHERE coalesce(dominant_weather_type, '') NOT IN ('Clear', 'Fog', 'Rain', 'Storm')
UNION ALL
SELECT *, 'similar_key'
FROM keys
QUALIFY count(*) OVER (
    PARTITION BY table_name, lower(trim(first_key, ' ')), lower(trim(second_key, ' '))
) > 1
