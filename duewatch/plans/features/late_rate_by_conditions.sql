WITH conditions AS (
    SELECT is_late,
        coalesce(dominant_weather_type, 'unknown') AS weather,
        CASE
            WHEN avg_traffic_index IS NULL OR isnan(avg_traffic_index) THEN 'unknown'
            WHEN avg_traffic_index >= 0.6 THEN 'heavy'
            ELSE 'light'
        END AS traffic,
        CASE is_weekend WHEN 1 THEN 'weekend' WHEN 0 THEN 'weekday' ELSE 'unknown' END AS due_day,
        CASE is_peak_season WHEN 1 THEN 'peak' WHEN 0 THEN 'off_peak' ELSE 'unknown' END AS season
    FROM (SELECT DISTINCT * FROM $silver_enrichment)
    WHERE is_late IS NOT NULL
)
SELECT weather, traffic, due_day, season, count(*) AS shipments,
    count(*) FILTER (is_late) AS late_shipments, avg(is_late::INTEGER) AS delay_rate
FROM conditions
GROUP BY CUBE (weather, traffic, due_day, season)
HAVING count(*) > 0
