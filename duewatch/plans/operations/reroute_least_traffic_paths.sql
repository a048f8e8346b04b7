WITH RECURSIVE legs AS (
    SELECT origin_city, destination_city, avg_traffic_index AS direct_traffic
    FROM traffic_risk
    WHERE origin_city <> destination_city AND avg_traffic_index BETWEEN 0.2 AND 1
        AND NOT isnan(avg_traffic_index)
), best (origin_city, destination_city, least_traffic)
USING KEY (origin_city, destination_city) AS (
    SELECT * FROM legs
    UNION ALL
    SELECT path.origin_city, leg.destination_city, min(path.least_traffic + leg.direct_traffic)
    FROM best path
    JOIN legs leg ON leg.origin_city = path.destination_city
    LEFT JOIN recurring.best known
        ON known.origin_city = path.origin_city AND known.destination_city = leg.destination_city
    WHERE (path.least_traffic + leg.direct_traffic >= known.least_traffic) IS NOT TRUE
    GROUP BY path.origin_city, leg.destination_city
)
SELECT origin_city, destination_city, count(*) AS shipments, direct_traffic, least_traffic
FROM $distinct_shipments
LEFT JOIN legs USING (origin_city, destination_city)
LEFT JOIN best USING (origin_city, destination_city)
WHERE origin_city <> destination_city
GROUP BY ALL
