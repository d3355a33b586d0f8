WITH ranges AS (
    SELECT kafka_partition, min(start_offset) AS start_offset, max(end_offset) AS end_offset
    FROM checkpoint_offsets
    WHERE batch_time >= TIMESTAMPTZ '2025-04-14 00:00:00+00' AND batch_time < TIMESTAMPTZ '2025-04-21 00:00:00+00'
    GROUP BY kafka_partition
)
SELECT kafka_partition, kafka_offset, kafka_timestamp, lower(hex(msg_key)) AS key_hex,
       lower(hex(msg_value)) AS value_hex
FROM customer_topic JOIN ranges USING (kafka_partition)
WHERE kafka_offset >= start_offset AND kafka_offset < end_offset
