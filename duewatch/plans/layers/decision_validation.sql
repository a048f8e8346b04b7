SELECT risk_category, count(*) AS shipments,
    ((2000 * sum(is_late) + count(is_late)) // (2 * count(is_late))) / 1000 AS actual_delay_rate,
    (sum(count(*)) OVER ())::BIGINT AS total_shipments
FROM $delivery_risk_decisions
GROUP BY risk_category
