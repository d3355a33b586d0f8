SELECT 'id' AS column_name, count(id) AS value_count, avg(id) AS mean, stddev_samp(id) AS stddev,
       min(id)::VARCHAR AS min_value, max(id)::VARCHAR AS max_value
FROM customer_history
UNION ALL
SELECT 'name', count(name), NULL, NULL, min(name), max(name) FROM customer_history
UNION ALL
SELECT 'email', count(email), NULL, NULL, min(email), max(email) FROM customer_history
