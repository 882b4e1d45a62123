-- The lines that are not blank, split into fields. In Latin-1 each byte is its own code point.
WITH decoded AS (
    SELECT
        file_id,
        string_split_regex(
            coalesce(
                regexp_replace(try(decode(file_bytes)), '^\x{FEFF}', ''),
                array_to_string(
                    [chr(('0x' || xx)::INT) FOR xx IN regexp_extract_all(hex(file_bytes), '..')],
                    ''
                )
            ),
            '\r?\n'
        ) AS lines
    FROM landing_files
), numbered AS (
    SELECT file_id, unnest(lines) AS raw_line, generate_subscripts(lines, 1) AS line_no FROM decoded
)
SELECT
    *,
    line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
    [
        regexp_replace(field, '^"([^"]*)"$', '\1')
        FOR field IN regexp_extract_all(raw_line || chr(9), '("[^"]*"|[^\t]*)\t', 1)
    ] AS fields
FROM numbered
WHERE regexp_matches(raw_line, '[^ \t]')
