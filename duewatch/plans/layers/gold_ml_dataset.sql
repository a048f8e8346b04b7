SELECT shipment_id, distance_km, shipment_weight_kg,
    if(NOT isnan(avg_traffic_index), avg_traffic_index, 0.5) AS avg_traffic_index,
    if(NOT isnan(weather_severity_score), weather_severity_score, 0.3) AS weather_severity_score,
    if(NOT isnan(historical_delay_rate), historical_delay_rate, 0.2) AS historical_delay_rate,
    if(NOT isnan(avg_delay_days), avg_delay_days, 1.0) AS avg_delay_days,
    is_weekend, is_peak_season, is_late::INTEGER AS is_late
FROM $silver_enrichment
