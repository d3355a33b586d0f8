SELECT batch_id, operation, count(*) AS row_count, (sum(count(*)) OVER (PARTITION BY batch_id))::BIGINT AS batch_rows
FROM customer_changes
GROUP BY batch_id, operation
