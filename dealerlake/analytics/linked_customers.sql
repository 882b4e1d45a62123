WITH links AS (
    SELECT telefono_cliente AS member, nullif(upper(cliente), '') AS token
    FROM {{analytics/real_line_requests}}
)
SELECT DISTINCT
    member AS telefono_cliente,
    least_member AS group_phone,
    count(DISTINCT member) OVER linked AS phones,
    count(DISTINCT token) OVER linked AS accounts,
    count(*) OVER linked AS events
FROM links JOIN {{operators/linked_members}} USING (member)
WINDOW linked AS (PARTITION BY least_member)
