-- One row per data line of an accepted file and column of its header.
SELECT file_id, line_no, column_no, clean_name, nullif(fields[column_no], '') AS cell
FROM {{landing/accepted_lines}}
JOIN {{landing/header_columns}} USING (file_id)
WHERE NOT is_header
