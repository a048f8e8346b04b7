WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_version, scored_month ORDER BY score)
        + (count(*) OVER (PARTITION BY model_version, scored_month, score) - 1) / 2 AS mean_rank
    FROM $judged_scores
)
SELECT model_version, scored_month, count(*) AS shipments, avg(score) AS avg_risk_score,
    avg(is_late) AS actual_delay_rate, avg((score - is_late) ** 2) AS brier_score,
    (sum(mean_rank * is_late) - sum(is_late) * (sum(is_late) + 1) / 2)
        / nullif(sum(is_late) * sum(1 - is_late), 0) AS roc_auc
FROM ranked
GROUP BY model_version, scored_month
