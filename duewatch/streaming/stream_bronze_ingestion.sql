SELECT file_name, count(*) FILTER (is_header) AS header_lines,
    count(*) FILTER (NOT is_header AND reason IS NULL) AS accepted_lines,
    count(*) FILTER (NOT is_header AND reason IS NOT NULL) AS rejected_lines,
    max(received_at) AS last_received_at
FROM $parsed_lines
GROUP BY file_name
