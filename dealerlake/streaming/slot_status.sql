SELECT
    source_name,
    _periodo,
    count(*) AS files,
    count(*) FILTER (verdict <> 'ok') AS rejected,
    last(file_id ORDER BY received_at, file_id) FILTER (verdict = 'ok') AS good_file_id,
    last(data_lines ORDER BY received_at, file_id) FILTER (verdict = 'ok') AS data_lines
FROM landing_files
JOIN {{landing/file_catalog}} USING (file_id)
JOIN {{landing/file_verdicts}} USING (file_id)
WHERE file_status <> 'stray'
GROUP BY ALL
