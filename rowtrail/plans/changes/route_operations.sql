SELECT CASE operation WHEN 't' THEN 'truncate' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' ELSE 'insert' END AS route,
       batch_id, seq, id, operation, cdc_timestamp
FROM customer_changes
WHERE operation IN ('t', 'u', 'd', 'c', 'r')
