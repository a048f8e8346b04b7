WITH backfilled AS (
    SELECT * FROM shipments_raw WHERE strftime(order_date, '%Y-%m') IS DISTINCT FROM '2024-11'
    UNION ALL
    SELECT * EXCLUDE (last_update_id)
    FROM $bronze_upsert
    WHERE strftime(order_date, '%Y-%m') = '2024-11'
)
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS row_count,
    count(*) FILTER (is_late) AS late_rows, count(*) - count(is_late) AS unlabelled_rows,
    count(*) - count(if(isnan(avg_traffic_index), NULL, avg_traffic_index)) AS no_traffic_rows
FROM (WITH shipments_raw AS (FROM backfilled) SELECT * FROM $silver_enrichment)
GROUP BY order_month
