WITH decided AS MATERIALIZED $delivery_risk_decisions,
categories AS (
    SELECT risk_category, count(*) AS shipments, avg(is_late) AS actual_delay_rate,
        row_number() OVER (
            ORDER BY list_position(['High', 'Medium', 'Low'], risk_category))::INTEGER AS "position"
    FROM decided
    GROUP BY risk_category
)
SELECT 'risk_distribution' AS panel, "position", risk_category, shipments FROM categories
UNION ALL BY NAME
SELECT 'delay_rate_by_risk' AS panel, "position", risk_category, actual_delay_rate FROM categories
UNION ALL BY NAME
SELECT 'total_shipments' AS panel, 1 AS "position", count(*) AS shipments FROM decided
UNION ALL BY NAME
SELECT 'risky_shipments' AS panel, shipment_id, delay_risk_score, recommended_action,
    row_number() OVER (ORDER BY round(delay_risk_score, 9) DESC, shipment_id)::INTEGER AS "position"
FROM decided
WHERE risk_category = 'High'
QUALIFY "position" <= 15
