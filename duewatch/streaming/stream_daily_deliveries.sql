SELECT carrier, updated_at::DATE AS report_date, count(*) FILTER (NOT is_stale) AS reports,
    count(*) FILTER (NOT is_stale AND is_late = 1) AS late_reports,
    count(*) FILTER (is_stale) AS stale_reports
FROM $delivery_reports
GROUP BY ALL
