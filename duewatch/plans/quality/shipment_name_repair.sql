WITH once AS (SELECT DISTINCT * FROM shipments_raw),
cells AS (
    SELECT shipment_id, unnest(range(7)) AS place,
        unnest(['city', 'city', 'state', 'state', 'carrier', 'mode', 'status']) AS kind,
        unnest([origin_city, destination_city, origin_state, destination_state, carrier,
            shipping_mode, delivery_status]) AS spelling
    FROM once
), counted AS (
    SELECT *, lower(nfc_normalize(regexp_replace(spelling, '^ +| +\z', '', 'g'))) AS folded,
        count(*) OVER (PARTITION BY kind, spelling) AS uses
    FROM cells
), voted AS (
    SELECT *, if(folded <> '', first_value(spelling) OVER (
        PARTITION BY kind, folded ORDER BY uses DESC, spelling), NULL) AS repaired
    FROM counted
), gathered AS (
    SELECT shipment_id, list(repaired ORDER BY place) AS fixed,
        count_if(repaired IS DISTINCT FROM spelling)::INTEGER AS repaired_values
    FROM voted
    GROUP BY shipment_id
)
SELECT once.* REPLACE (fixed[1] AS origin_city, fixed[2] AS destination_city,
    fixed[3] AS origin_state, fixed[4] AS destination_state, fixed[5] AS carrier,
    fixed[6] AS shipping_mode, fixed[7] AS delivery_status), repaired_values
FROM once JOIN gathered USING (shipment_id)
