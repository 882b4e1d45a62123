SELECT
    _periodo,
    column_name,
    count(*) FILTER (written IS NULL) AS missing,
    count(number) AS parsed,
    count(written) - count(number) AS rejected,
    coalesce(sum(number), 0)::DECIMAL(28, 2) AS amount,
    first(written ORDER BY uses DESC, written) FILTER (written IS NOT NULL AND number IS NULL)
        AS top_rejected
FROM (
    SELECT *, count(*) OVER (PARTITION BY _periodo, column_name, written) AS uses
    FROM {{quality/delivered_amounts}}
)
GROUP BY _periodo, column_name
