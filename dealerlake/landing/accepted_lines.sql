SELECT * FROM {{landing/file_lines}}
WHERE file_id IN (SELECT file_id FROM {{landing/file_verdicts}} WHERE verdict = 'ok')
