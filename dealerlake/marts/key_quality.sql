-- Whole-number division takes halves up exactly.
SELECT *, ((20000 * key_ok + total) // (2 * total)) / 100 AS pct_key_ok
FROM (
    SELECT _periodo, count(*) AS total, count(*) FILTER (dq_key_ok) AS key_ok
    FROM {{marts/period_rows}}
    GROUP BY ALL
)
