-- Outbox rows inside one delivery window (low exclusive, high inclusive).
SELECT update_id, contactid, row_cre_dt FROM contact_outbox
WHERE row_cre_dt > TIMESTAMP '2025-03-01 00:00:00' AND row_cre_dt <= TIMESTAMP '2025-06-01 00:00:00'
