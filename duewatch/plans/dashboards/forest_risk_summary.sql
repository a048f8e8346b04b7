SELECT risk_category, count(*) AS shipments, count(*) / sum(count(*)) OVER () AS share,
    avg(delay_risk_score) FILTER (delay_risk_score BETWEEN 0 AND 1
        AND NOT isnan(delay_risk_score)) AS avg_risk_score,
    avg(is_late) AS actual_delay_rate,
    count(*) - count(is_late) AS unlabelled_shipments
FROM $delivery_risk_decisions
GROUP BY risk_category
