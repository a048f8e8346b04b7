SELECT DISTINCT origin_city, destination_city, actual_delivery_date AS delivery_date,
    count(*) OVER (PARTITION BY origin_city, destination_city, actual_delivery_date) AS deliveries,
    count(*) OVER recent AS deliveries_28d,
    avg(is_late) OVER recent AS delay_rate_28d
FROM $distinct_shipments
WHERE is_late IS NOT NULL AND origin_city IS NOT NULL AND destination_city IS NOT NULL
WINDOW recent AS (
    PARTITION BY origin_city, destination_city ORDER BY actual_delivery_date
    RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW
)
