SELECT lower(hex(msg_key)) AS key_hex, count(*) AS messages, (sum(count(*)) OVER ())::BIGINT AS keyed_messages
FROM customer_topic
WHERE msg_key IS NOT NULL
GROUP BY msg_key
QUALIFY messages * 100 >= keyed_messages
