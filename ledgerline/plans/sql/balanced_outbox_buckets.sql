-- NTILE(max(1, round(n / 17))) in id order.
SELECT update_id,
       CAST(ntile((SELECT greatest(1, CAST(floor(count(*) / 17.0 + 0.5) AS BIGINT)) FROM contact_outbox))
            OVER (ORDER BY update_id) AS INTEGER) AS bucket
FROM contact_outbox
