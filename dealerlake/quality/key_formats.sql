WITH bronze_rows AS (
    SELECT *, [telf_cliente, fecha, hora] AS _cells FROM {{layers/snapshot_rows}}
), cells AS (
    SELECT
        unnest(['telf_cliente', 'fecha', 'hora']) AS column_name,
        unnest(_cells) AS cell,
        unnest([dq_tel_len_9, _fecha_evt IS NOT NULL, _hora_evt IS NOT NULL]) AS usable
    FROM {{layers/cleaned_rows}}
)
SELECT
    column_name,
    regexp_replace(regexp_replace(cell, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
    count(*) AS row_count,
    count(*) FILTER (usable) AS usable_rows,
    min(cell) AS example
FROM cells
GROUP BY ALL
