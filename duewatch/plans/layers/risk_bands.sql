-- The rows of the enclosing statement's "scored", with their category and action.
SELECT *,
    CASE
        WHEN isnan(delay_risk_score) THEN 'High'
        WHEN delay_risk_score < 0.3 THEN 'Low'
        WHEN delay_risk_score < 0.7 THEN 'Medium'
        ELSE 'High'
    END AS risk_category,
    CASE risk_category
        WHEN 'Low' THEN 'No action required'
        WHEN 'Medium' THEN 'Monitor shipment closely'
        ELSE 'Reroute shipment / Alert operations'
    END AS recommended_action
FROM scored
