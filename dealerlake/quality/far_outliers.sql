WITH placed AS (
    SELECT
        _periodo, _record_hash, nullif(upper(canal), '') AS channel, ruc_entidad, monto_total,
        row_number() OVER (PARTITION BY _periodo, channel ORDER BY monto_total) AS place,
        count(*) OVER (PARTITION BY _periodo, channel) AS n
    FROM {{layers/curated_rows}}
    WHERE monto_total IS NOT NULL
)
SELECT
    _periodo, _record_hash, channel AS canal, ruc_entidad, monto_total,
    max(monto_total) FILTER (place = ceil(n / 4)) OVER peers AS q1,
    max(monto_total) FILTER (place = ceil(3 * n / 4)) OVER peers AS q3
FROM placed
WINDOW peers AS (PARTITION BY _periodo, channel)
QUALIFY monto_total NOT BETWEEN q1 - 3 * (q3::DECIMAL(28, 2) - q1)
    AND q3 + 3 * (q3::DECIMAL(28, 2) - q1)
