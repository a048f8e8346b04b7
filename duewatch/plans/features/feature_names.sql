SELECT unnest([
    'distance_km', 'shipment_weight_kg', 'avg_traffic_index', 'weather_severity_score',
    'historical_delay_rate', 'avg_delay_days', 'is_weekend', 'is_peak_season'
]) AS feature
