SELECT DISTINCT batch_id, seq, id, name, email, operation, cdc_timestamp
FROM customer_changes
QUALIFY dense_rank() OVER (PARTITION BY batch_id ORDER BY seq) <= 5
