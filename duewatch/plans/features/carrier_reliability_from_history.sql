SELECT carrier, count(*) AS shipments, avg(is_late) AS historical_delay_rate,
    avg(delay) FILTER (delay > 0) AS avg_delay_days
FROM $distinct_shipments
WHERE is_late IS NOT NULL AND carrier IS NOT NULL AND actual_delivery_date < DATE '2024-07-01'
GROUP BY carrier
