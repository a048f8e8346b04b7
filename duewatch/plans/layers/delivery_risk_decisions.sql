WITH stops AS (
    SELECT row_no, shipment_id, is_late, root_id, arg_max(late_share, depth) AS late_share
    FROM $forest_walks
    GROUP BY ALL
), scored AS (
    SELECT row_no, shipment_id, is_late, avg(late_share ORDER BY root_id) AS delay_risk_score
    FROM stops
    GROUP BY ALL
)
SELECT shipment_id, delay_risk_score, risk_category, recommended_action, is_late
FROM $risk_bands
