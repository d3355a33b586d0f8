SELECT DISTINCT id, name, email, created_at, updated_at, operation, cdc_timestamp
FROM customer_changes
WHERE operation IS NOT NULL
