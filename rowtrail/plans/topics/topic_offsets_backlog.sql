WITH committed AS (
    SELECT kafka_partition, max(end_offset) AS committed_offset FROM checkpoint_offsets WHERE is_committed GROUP BY 1
),
marked AS (
    SELECT *, coalesce(kafka_offset >= committed_offset, true) AS is_pending
    FROM customer_topic LEFT JOIN committed USING (kafka_partition)
)
SELECT kafka_partition, count(*) AS messages, min(kafka_offset) AS earliest_offset,
       max(kafka_offset) + 1 AS next_offset,
       committed_offset, count(*) FILTER (is_pending) AS backlog,
       min(kafka_timestamp) FILTER (is_pending) AS oldest_pending
FROM marked
GROUP BY kafka_partition, committed_offset
