WITH cells AS (
    UNPIVOT (
        SELECT DISTINCT gold.* EXCLUDE (is_late), year(order_date) AS order_year
        FROM $gold_ml_dataset gold
        JOIN $distinct_shipments USING (shipment_id)
        WHERE year(order_date) IN (2023, 2024)
    ) ON COLUMNS(* EXCLUDE (shipment_id, order_year)) INTO NAME feature VALUE x
), shares AS (
    SELECT feature, order_year,
        sum(if(order_year = 2023, 1, 0)) OVER up_to_x
            / nullif(sum(if(order_year = 2023, 1, 0)) OVER whole, 0) AS baseline_share,
        sum(if(order_year = 2024, 1, 0)) OVER up_to_x
            / nullif(sum(if(order_year = 2024, 1, 0)) OVER whole, 0) AS current_share
    FROM cells
    WHERE isfinite(x)
    WINDOW whole AS (PARTITION BY feature), up_to_x AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(*) FILTER (order_year = 2023) AS baseline_rows,
    count(*) FILTER (order_year = 2024) AS current_rows,
    max(abs(baseline_share - current_share)) AS ks_distance
FROM $feature_names
LEFT JOIN shares USING (feature)
GROUP BY feature
