WITH s AS $distinct_shipments,
candidates AS (
    SELECT origin_state, destination_state, carrier AS suggested_carrier,
        sum(is_late) / count(*) AS suggested_delay_rate, count(*) AS suggested_shipments
    FROM s
    WHERE is_late IS NOT NULL AND carrier IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT shipment_id, carrier, suggested_carrier, suggested_delay_rate, suggested_shipments
FROM s
JOIN $current_decisions USING (shipment_id)
LEFT JOIN candidates c
    ON c.origin_state = s.origin_state AND c.destination_state = s.destination_state
    AND suggested_carrier IS DISTINCT FROM carrier
WHERE is_open AND risk_category = 'High'
QUALIFY row_number() OVER (
    PARTITION BY shipment_id
    ORDER BY suggested_delay_rate, suggested_shipments DESC, suggested_carrier
) = 1
