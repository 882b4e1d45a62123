WITH lines AS {{landing/accepted_lines}}
SELECT
    file_id,
    line.line_no,
    CASE
        WHEN line.raw_line = head.raw_line THEN 'repeated_header'
        WHEN len(line.fields) < len(head.fields) THEN 'too_few_fields'
        WHEN len(line.fields) > len(head.fields) THEN 'too_many_fields'
    END AS reason,
    len(head.fields)::INT AS expected_fields,
    len(line.fields)::INT AS found_fields,
    line.raw_line
FROM lines AS line
JOIN lines AS head USING (file_id)
WHERE head.is_header AND NOT line.is_header AND reason IS NOT NULL
