WITH trials AS (
    SELECT *, score >= threshold_percent / 100 AS flagged
    FROM (SELECT *, unnest(range(5, 100, 5))::INTEGER AS threshold_percent FROM $judged_scores)
)
SELECT model_version, threshold_percent,
    count(*) FILTER (flagged AND is_late = 1) AS true_positives,
    count(*) FILTER (flagged AND is_late = 0) AS false_positives,
    count(*) FILTER (NOT flagged AND is_late = 1) AS false_negatives,
    count(*) FILTER (NOT flagged AND is_late = 0) AS true_negatives,
    avg(is_late) FILTER (flagged) AS alert_precision,
    avg(flagged::INTEGER) FILTER (is_late = 1) AS alert_recall
FROM trials
GROUP BY ALL
