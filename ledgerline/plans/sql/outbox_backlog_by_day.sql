-- Backlog per creation day and user.
SELECT CAST(row_cre_dt AS DATE) AS day, row_cre_usr_id, count(*) AS rows,
       count(*) FILTER (WHERE row_cre_dt > TIMESTAMP '2025-09-30 23:59:59') AS pending,
       count(DISTINCT contactid) AS contacts
FROM contact_outbox GROUP BY 1, 2
