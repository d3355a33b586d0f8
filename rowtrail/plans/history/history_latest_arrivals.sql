SELECT (row_number() OVER (ORDER BY kafka_timestamp DESC, seq DESC, opened_commit DESC))::INT AS place,
       seq, opened_commit, id, name, email, is_current, kafka_timestamp
FROM customer_history
QUALIFY place <= 10
