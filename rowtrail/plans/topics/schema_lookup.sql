WITH framed AS (
    SELECT topic, kafka_timestamp, TRY_CAST('0x' || hex(msg_value)[3:10] AS BIGINT) AS schema_id
    FROM (SELECT * FROM customer_topic UNION ALL SELECT * FROM app_topics)
    WHERE octet_length(msg_value) >= 5 AND starts_with(hex(msg_value), '00')
)
SELECT topic, schema_id, subject IS NOT NULL AS is_known, subject, version, count(*) AS messages,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM framed LEFT JOIN schema_registry USING (schema_id)
GROUP BY ALL
