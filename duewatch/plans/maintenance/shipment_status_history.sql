WITH placed AS (
    SELECT *, change_type = 'delete' AS deleted,
        row_number() OVER history AS place, lead(updated_at) OVER history AS next_at
    FROM (SELECT DISTINCT * FROM shipment_updates)
    WINDOW history AS (PARTITION BY shipment_id ORDER BY updated_at, update_id)
), runs AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY shipment_id, delivery_status ORDER BY place
    ) AS run
    FROM placed
    WHERE NOT deleted
)
SELECT shipment_id,
    (row_number() OVER (PARTITION BY shipment_id ORDER BY min(place)))::INTEGER AS period_no,
    delivery_status, min(updated_at) AS valid_from, last(next_at ORDER BY place) AS valid_to,
    count(*) AS updates
FROM runs
GROUP BY shipment_id, delivery_status, run
