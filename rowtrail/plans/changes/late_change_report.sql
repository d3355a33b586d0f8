WITH changes AS (
    SELECT DISTINCT seq, id, operation, kafka_timestamp FROM customer_changes WHERE operation IN ('c', 'r', 'u', 'd')
)
SELECT c.seq, c.id, c.operation, c.kafka_timestamp, max(n.seq) AS overtaken_by, min(n.kafka_timestamp) AS overtaken_at
FROM changes AS c JOIN changes AS n ON n.id = c.id AND n.seq > c.seq AND n.kafka_timestamp < c.kafka_timestamp
GROUP BY ALL
