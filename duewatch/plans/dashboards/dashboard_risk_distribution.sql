SELECT risk_category, count(shipment_id) AS shipments
FROM $current_decisions
GROUP BY ALL
