SELECT s.*, w.city, w.weather_severity_score, w.dominant_weather_type, t.avg_traffic_index,
    c.historical_delay_rate, c.avg_delay_days,
    s.actual_delivery_date > s.expected_delivery_date AS is_late,
    (isodow(s.expected_delivery_date) >= 6)::INTEGER AS is_weekend,
    (month(s.order_date) >= 10)::INTEGER AS is_peak_season
FROM shipments_raw s
LEFT JOIN weather_risk w ON w.city = s.origin_city
LEFT JOIN traffic_risk t
    ON t.origin_city = s.origin_city AND t.destination_city = s.destination_city
LEFT JOIN carrier_reliability c ON c.carrier = s.carrier
