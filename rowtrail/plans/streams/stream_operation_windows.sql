WITH changes AS (
    SELECT DISTINCT seq, operation, kafka_timestamp,
           make_timestamptz(epoch_us(date_trunc('hour', make_timestamp(epoch_us(cdc_timestamp))))) AS window_start
    FROM customer_changes WHERE operation IS NOT NULL AND cdc_timestamp IS NOT NULL
)
SELECT window_start, operation, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS changes,
       max(kafka_timestamp) AS last_arrival
FROM changes
GROUP BY window_start, operation
