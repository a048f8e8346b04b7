WITH placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY model_version ORDER BY score DESC, shipment_id) - 1 AS p,
        count(*) OVER (PARTITION BY model_version) AS n
    FROM $judged_scores
)
SELECT model_version, (1 + 10 * p // n)::INTEGER AS decile, count(*) AS shipments,
    avg(score) AS avg_risk_score, avg(is_late) AS actual_delay_rate,
    sum(sum(is_late)) OVER (PARTITION BY model_version ORDER BY min(p))
        / nullif(sum(sum(is_late)) OVER (PARTITION BY model_version), 0) AS captured_share
FROM placed
GROUP BY model_version, decile
