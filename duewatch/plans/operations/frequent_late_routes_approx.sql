SELECT origin_city, destination_city, count(*) AS approx_late_rows,
    (sum(count(*)) OVER ())::BIGINT AS total_late_rows
FROM shipments_raw
WHERE actual_delivery_date > expected_delivery_date
    AND origin_city IS NOT NULL AND destination_city IS NOT NULL
GROUP BY origin_city, destination_city
QUALIFY 1000 * approx_late_rows > total_late_rows
