WITH credits AS (
    SELECT telefono_cliente, fecha_evento, nullif(ruc_entidad, '') AS payee, total AS paid, true AS found
    FROM {{analytics/real_line_requests}}
    QUALIFY row_number() OVER (
        PARTITION BY telefono_cliente, fecha_evento ORDER BY payee IS NULL, _periodo
    ) = 1
), judged AS (
    SELECT
        _periodo,
        nullif(ruc_entidad, '') AS claimant,
        total AS claimed,
        paid,
        CASE
            WHEN NOT dq_key_ok THEN 'without_key'
            WHEN NOT dq_tel_len_9 OR telefono_cliente = '999999999' THEN 'unverifiable'
            WHEN claimant IS NULL OR found AND payee IS NULL THEN 'unverifiable'
            WHEN found IS NULL THEN 'unreported'
            WHEN payee <> claimant THEN 'disputed'
            WHEN row_number() OVER (
                PARTITION BY telefono_cliente, fecha_evento, ruc_entidad ORDER BY _periodo
            ) = 1 THEN 'granted'
            ELSE 'repeated'
        END AS ruling
    FROM {{layers/curated_claims}} LEFT JOIN credits USING (telefono_cliente, fecha_evento)
)
SELECT
    _periodo,
    claimant AS ruc_entidad,
    count(*) AS claims,
    count(*) FILTER (ruling = 'granted') AS granted,
    count(*) FILTER (ruling = 'repeated') AS repeated,
    count(*) FILTER (ruling = 'disputed') AS disputed,
    count(*) FILTER (ruling = 'unreported') AS unreported,
    count(*) FILTER (ruling = 'unverifiable') AS unverifiable,
    count(*) FILTER (ruling = 'without_key') AS without_key,
    coalesce(sum(claimed), 0)::DECIMAL(28, 2) AS claimed_total,
    coalesce(sum(paid) FILTER (ruling = 'granted'), 0)::DECIMAL(28, 2) AS granted_total,
    coalesce(sum(claimed) FILTER (ruling = 'repeated'), 0)::DECIMAL(28, 2) AS repeated_total,
    coalesce(sum(claimed) FILTER (ruling IN ('unverifiable', 'without_key')), 0)::DECIMAL(28, 2)
        AS unchecked_total,
    (claimed_total - granted_total - repeated_total - unchecked_total)::DECIMAL(28, 2) AS open_balance
FROM judged
GROUP BY _periodo, claimant
