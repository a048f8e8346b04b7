WITH binned AS (
    SELECT model_version, date_trunc('month', scored_at)::DATE AS scored_month,
        len([tenth FOR tenth IN range(1, 10) IF tenth / 10 <= delay_risk_score]) AS bin
    FROM (SELECT DISTINCT * FROM score_log)
    WHERE delay_risk_score BETWEEN 0 AND 1 AND NOT isnan(delay_risk_score)
), tried AS (
    SELECT *, unnest(range(10)) AS bin_no FROM binned
), baseline AS (
    SELECT model_version, bin_no, (count(*) FILTER (bin = bin_no) + 0.5) / (count(*) + 5) AS before
    FROM tried WHERE year(scored_month) = 2023 GROUP BY ALL
), months AS (
    SELECT model_version, scored_month, bin_no, count(*) AS scores,
        (count(*) FILTER (bin = bin_no) + 0.5) / (count(*) + 5) AS share
    FROM tried WHERE year(scored_month) >= 2024 GROUP BY ALL
)
SELECT model_version, scored_month, scores,
    sum((share - before) * ln(share / before)) AS stability_index
FROM months LEFT JOIN baseline USING (model_version, bin_no)
GROUP BY ALL
