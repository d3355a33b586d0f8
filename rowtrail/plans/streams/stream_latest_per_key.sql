SELECT topic, lower(hex(msg_key)) AS key_hex, kafka_partition, kafka_offset, kafka_timestamp,
       lower(hex(msg_value)) AS value_hex
FROM app_topics
WHERE msg_key IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY topic, msg_key ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) = 1
    AND octet_length(msg_value) > 0
