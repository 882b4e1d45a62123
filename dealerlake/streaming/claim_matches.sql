SELECT DISTINCT
    claim._record_hash AS claim_hash,
    report._record_hash AS report_hash,
    telefono_cliente,
    claim.ts_evento AS claim_ts,
    report.ts_evento AS report_ts,
    claim.total AS claimed_total,
    report.total AS reported_total
FROM {{layers/cleaned_claims}} AS claim
JOIN {{layers/cleaned_history}} AS report USING (telefono_cliente)
WHERE claim.dq_tel_len_9
    AND telefono_cliente <> '999999999'
    AND abs(epoch(claim.ts_evento) - epoch(report.ts_evento)) <= 120 * 60
