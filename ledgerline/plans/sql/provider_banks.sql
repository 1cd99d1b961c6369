-- Distinct provider bank ids, NULL row for providers without one.
SELECT DISTINCT p.providerid, b.hb_bank_id
FROM (SELECT DISTINCT providerid FROM vcc_activity) p
LEFT JOIN bank_account b ON b.entity_id = p.providerid AND b.entity_type = 'Provider'
