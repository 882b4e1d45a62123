WITH bronze_rows AS (SELECT *, monto_total AS _written FROM {{layers/current_rows}}),
rejected AS (
    SELECT
        _periodo,
        nullif(ruc_entidad, '') AS ruc_entidad,
        regexp_replace(_written, '^[\s\v]+|[\s\v]+$', '', 'g') AS trimmed,
        regexp_replace(trimmed, '^([(+-]?)S/\.? *', '\1') AS unmarked,
        regexp_replace(unmarked, '^\((.*)\)$', '-\1') AS signed,
        replace(
            CASE
                WHEN regexp_full_match(signed, '[+-]?\d{1,3}(\.\d{3})+(,\d+|\.\d{3})')
                    THEN replace(signed, '.', '')
                WHEN regexp_full_match(signed, '[+-]?\d{1,3}(,\d{3})+(\.\d+|,\d{3})')
                    THEN replace(signed, ',', '')
                ELSE signed
            END, ',', '.'
        ) AS plain,
        CASE WHEN regexp_full_match(plain, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(plain AS DECIMAL(18, 2)) END AS amount
    FROM {{layers/latest_requests}}
    WHERE trim(_written, ' ') <> '' AND monto_total IS NULL
)
SELECT
    _periodo,
    ruc_entidad,
    count(*) AS rejected,
    count(amount) AS recoverable,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS recoverable_amount
FROM rejected
GROUP BY ALL
