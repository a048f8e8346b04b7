WITH s AS $distinct_shipments,
records AS (
    SELECT asked.carrier, asked.order_date, count(*) AS n, avg(is_late) AS rate,
        avg(delay) FILTER (delay > 0) AS days
    FROM (SELECT DISTINCT carrier, order_date FROM s) asked
    JOIN s past ON past.carrier = asked.carrier AND past.actual_delivery_date < asked.order_date
    WHERE is_late IS NOT NULL AND (past.actual_delivery_date < past.order_date) IS NOT TRUE
    GROUP BY ALL
)
SELECT shipment_id, coalesce(n, 0) AS history_shipments,
    coalesce(rate, 0.2) AS historical_delay_rate, coalesce(days, 1.0) AS avg_delay_days
FROM s LEFT JOIN records USING (carrier, order_date)
