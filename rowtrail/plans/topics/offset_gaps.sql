SELECT kafka_partition, lag(kafka_offset) OVER in_order + 1 AS first_missing, kafka_offset - 1 AS last_missing,
       kafka_offset - lag(kafka_offset) OVER in_order - 1 AS missing,
       lag(kafka_timestamp) OVER in_order AS time_before, kafka_timestamp AS time_after
FROM customer_topic
WINDOW in_order AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY missing > 0
