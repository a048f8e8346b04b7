SELECT risk_category, count(*) AS shipments, max(scored_at) AS last_scored_at
FROM $current_decisions
GROUP BY ALL
