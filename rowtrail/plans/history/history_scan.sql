SELECT seq, opened_commit, id, name, email, created_at, updated_at, valid_from, valid_to, is_current,
       cdc_timestamp, kafka_timestamp, processed_at
FROM customer_history
