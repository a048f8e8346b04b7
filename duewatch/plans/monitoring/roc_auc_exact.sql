-- The Mann-Whitney statistic, from mean ranks.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_version ORDER BY score)
        + (count(*) OVER (PARTITION BY model_version, score) - 1) / 2 AS mean_rank
    FROM $judged_scores
)
SELECT model_version, count(*) FILTER (is_late = 1) AS late_shipments,
    count(*) FILTER (is_late = 0) AS on_time_shipments,
    (sum(mean_rank * is_late) - late_shipments * (late_shipments + 1) / 2)
        / nullif(late_shipments * on_time_shipments, 0) AS roc_auc
FROM ranked
GROUP BY model_version
