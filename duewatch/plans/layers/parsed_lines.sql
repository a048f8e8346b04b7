-- Every landed line with its fields, whether it is a header, and the first rule that it breaks.
SELECT *, coalesce(starts_with(raw_line, 'shipment_id|'), false) AS is_header,
    CASE
        WHEN raw_line IS NULL OR len(f) <> 13 THEN 'field_count'
        WHEN f[1] = '' THEN 'missing_id'
        WHEN len([
            d FOR d IN f[2:4]
            IF d <> '' AND (
                NOT regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                OR d LIKE '0000%'
                OR try_cast(d AS DATE) IS NULL
            )
        ]) > 0 THEN 'bad_date'
        WHEN NOT regexp_full_match(f[9], '(-?[0-9]{1,18})?') THEN 'bad_distance'
        WHEN NOT regexp_full_match(f[12], '(-?[0-9]+(\.[0-9]+)?)?') THEN 'bad_weight'
    END AS reason
FROM (SELECT *, string_split(raw_line, '|') AS f FROM shipment_lines)
