SELECT shipment_id, report_id, observed_at,
    coalesce(weather_severity_score, 0.3) AS weather_severity_score
FROM $distinct_shipments
LEFT JOIN (
    SELECT * FROM weather_reports
    WHERE observed_at IS NOT NULL AND weather_severity_score BETWEEN 0 AND 1
        AND NOT isnan(weather_severity_score)
) ON city = origin_city AND received_at < order_date::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY observed_at DESC, report_id DESC) = 1
