WITH monthly AS (
    SELECT carrier, date_trunc('month', expected_delivery_date)::DATE AS due_month,
        count(*) AS shipments, sum(is_late) / count(*) AS delay_rate,
        list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay_days
    FROM $distinct_shipments
    WHERE is_late IS NOT NULL AND carrier IS NOT NULL
    GROUP BY carrier, due_month
)
SELECT this.*,
    (rank() OVER (PARTITION BY this.due_month ORDER BY this.delay_rate))::INTEGER AS month_rank,
    previous.delay_rate AS previous_delay_rate
FROM monthly this
LEFT JOIN monthly previous
    ON previous.carrier = this.carrier AND previous.due_month + INTERVAL 1 MONTH = this.due_month
