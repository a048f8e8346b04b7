SELECT shipment_id,
    [
        distance_km, shipment_weight_kg, avg_traffic_index, weather_severity_score,
        historical_delay_rate, avg_delay_days, is_weekend, is_peak_season
    ]::DOUBLE[] AS features,
    is_late,
    if(('0x' || md5(shipment_id)[:8])::BIGINT % 100 < 80, 'train', 'test') AS split
FROM $usable_rows
