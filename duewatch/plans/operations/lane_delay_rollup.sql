SELECT
    CASE grouping(origin_state, destination_state)
        WHEN 0 THEN 'lane' WHEN 1 THEN 'origin' ELSE 'total'
    END AS level,
    origin_state, destination_state, count(*) AS shipments, sum(is_late)::BIGINT AS late_shipments,
    avg(is_late) AS delay_rate, avg(delay) FILTER (delay > 0) AS avg_delay_days
FROM $distinct_shipments
WHERE is_late IS NOT NULL
GROUP BY ROLLUP (origin_state, destination_state)
HAVING count(*) > 0
