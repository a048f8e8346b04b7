SELECT a.city AS origin_city, b.city AS destination_city, count(s.shipment_id) AS shipments,
    0.2 + 0.8 * (shipments / greatest(max(shipments) OVER (), 1)) AS avg_traffic_index
FROM weather_risk a
JOIN weather_risk b ON a.city <> b.city
LEFT JOIN $distinct_shipments s ON s.origin_city = a.city AND s.destination_city = b.city
GROUP BY a.city, b.city
