SELECT carrier, report_date, count(*) AS overdue_shipments,
    count(*) FILTER (expected_delivery_date = report_date - 1) AS newly_overdue
FROM $distinct_shipments
JOIN (
    SELECT day::DATE AS report_date
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) days (day)
) ON report_date > expected_delivery_date
    AND report_date <= coalesce(actual_delivery_date, DATE '2024-12-31')
WHERE carrier IS NOT NULL AND delivery_status IS DISTINCT FROM 'Cancelled'
GROUP BY ALL
