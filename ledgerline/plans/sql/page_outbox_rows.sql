-- Page 3 of 50 pending rows in (stamp, id) order.
WITH p AS (
  SELECT update_id, contactid, row_cre_dt,
         row_number() OVER (ORDER BY row_cre_dt, update_id) AS position,
         count(*) OVER () AS n
  FROM contact_outbox WHERE row_cre_dt > TIMESTAMP '2025-01-01 00:00:00'
)
SELECT update_id, contactid, row_cre_dt, position, CAST(ceil(n / 50.0) AS BIGINT) AS pages
FROM p WHERE position BETWEEN 101 AND 150
