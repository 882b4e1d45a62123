WITH requests AS {{analytics/real_line_requests}},
lines AS (SELECT telefono_cliente, min(_periodo) AS cohort FROM requests GROUP BY ALL),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM lines GROUP BY ALL)
SELECT
    cohort,
    _periodo,
    count(DISTINCT telefono_cliente) AS customers,
    count(*) AS events,
    cohort_size,
    customers / cohort_size AS share
FROM requests JOIN lines USING (telefono_cliente) JOIN sizes USING (cohort)
GROUP BY cohort, _periodo, cohort_size
