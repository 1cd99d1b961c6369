-- Newest queued row per contact (largest id), with the queue count.
WITH r AS (
  SELECT contactid, update_id, row_cre_dt,
         row_number() OVER (PARTITION BY contactid ORDER BY update_id DESC) AS rn,
         count(*) OVER (PARTITION BY contactid) AS queued
  FROM contact_outbox
)
SELECT contactid, update_id, row_cre_dt, queued FROM r WHERE rn = 1
