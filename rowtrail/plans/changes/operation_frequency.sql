SELECT operation, count(*) AS row_count, (row_number() OVER (ORDER BY count(*) DESC, operation))::INT AS place
FROM customer_changes
WHERE operation IS NOT NULL
GROUP BY operation
