WITH messages AS (
    SELECT *, lower(hex(msg_value)) AS digits FROM app_topics
)
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN coalesce(digits, '') = '' THEN 'tombstone' WHEN length(digits) < 10 THEN 'too_short'
            WHEN digits[1:2] <> '00' THEN 'bad_magic' ELSE 'framed' END AS status,
       CASE WHEN status <> 'tombstone' THEN ('0x' || digits[1:2])::INT END AS magic,
       CASE WHEN status = 'framed' THEN ('0x' || digits[3:10])::BIGINT END AS schema_id,
       CASE WHEN status = 'framed' THEN digits[11:] END AS body_hex
FROM messages
