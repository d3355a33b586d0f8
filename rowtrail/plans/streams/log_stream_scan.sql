SELECT topic, kafka_partition, kafka_offset, kafka_timestamp,
       lower(hex(msg_key)) AS key_hex, lower(hex(msg_value)) AS value_hex
FROM customer_topic
