WITH cells AS (
    UNPIVOT $usable_rows
    ON COLUMNS(* EXCLUDE (shipment_id, is_late)) INTO NAME feature VALUE x
)
SELECT feature, count(x) AS shipments, min(x) AS min_value, max(x) AS max_value,
    avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
    if(min(x) < max(x) AND min(is_late) < max(is_late), corr(x, is_late), NULL) AS label_correlation
FROM $feature_names
LEFT JOIN cells USING (feature)
GROUP BY feature
