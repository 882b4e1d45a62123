SELECT
    _periodo,
    sk_canal,
    (row_number() OVER (stratum ORDER BY sha256('audit||' || _record_hash)))::INT AS draw_no,
    fact_id, _record_hash, _source_file, monto_total,
    count(*) OVER stratum AS group_size,
    group_size / least(group_size, 25) AS weight
FROM {{layers/facts}}
WINDOW stratum AS (PARTITION BY _periodo, sk_canal)
QUALIFY draw_no <= 25
