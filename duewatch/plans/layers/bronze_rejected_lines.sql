SELECT line_id, file_name, raw_line, reason
FROM $parsed_lines
WHERE NOT is_header AND reason IS NOT NULL
