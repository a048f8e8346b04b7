WITH sound AS (
    SELECT DISTINCT * FROM weather_reports
    WHERE city IS NOT NULL AND weather_severity_score BETWEEN 0 AND 1
        AND NOT isnan(weather_severity_score)
), commonest AS (
    SELECT city, known AS dominant_weather_type
    FROM sound
    JOIN unnest(['Clear', 'Fog', 'Rain', 'Storm']) kinds (known)
        ON translate(trim(weather_type, ' '), upper(known), lower(known)) = lower(known)
    GROUP BY city, known
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, known) = 1
)
SELECT city, count(*) AS reports, avg(weather_severity_score) AS weather_severity_score,
    dominant_weather_type
FROM sound LEFT JOIN commonest USING (city)
GROUP BY ALL
