SELECT count(*) AS total_rows, count(*) FILTER (is_current) AS open_rows,
       count(DISTINCT id) AS customers, count(DISTINCT id) FILTER (is_current) AS open_customers
FROM customer_history
