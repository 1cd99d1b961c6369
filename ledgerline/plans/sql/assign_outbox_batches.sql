-- Fixed-size delivery batches in id order.
SELECT update_id, CAST(ceil(row_number() OVER (ORDER BY update_id) / 2500.0) AS BIGINT) AS batch_id,
       'N' AS process_flag
FROM contact_outbox
