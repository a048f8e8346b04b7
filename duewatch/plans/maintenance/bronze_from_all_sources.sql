WITH claims AS (
    SELECT 1 AS precedence, 'feed' AS source, * EXCLUDE (update_id, updated_at) FROM $latest_updates
    UNION ALL BY NAME
    SELECT 2 AS precedence, 'files' AS source, * EXCLUDE (file_name, raw_line)
    FROM $bronze_ingestion JOIN shipment_lines USING (line_id)
    UNION ALL BY NAME
    SELECT 3 AS precedence, 'export' AS source, * FROM shipments_raw
)
SELECT * EXCLUDE (precedence, change_type, received_at, line_id)
FROM claims
QUALIFY change_type IS DISTINCT FROM 'delete' AND 1 = row_number() OVER (
    PARTITION BY shipment_id ORDER BY precedence, received_at DESC, line_id DESC)
