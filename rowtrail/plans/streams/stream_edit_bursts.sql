WITH changes AS (
    SELECT DISTINCT seq, id, operation, cdc_timestamp FROM customer_changes
    WHERE operation IN ('c', 'r', 'u', 'd') AND id IS NOT NULL AND cdc_timestamp IS NOT NULL
),
pauses AS (
    SELECT *,
           epoch_us(cdc_timestamp) - lag(epoch_us(cdc_timestamp)) OVER (PARTITION BY id ORDER BY cdc_timestamp) AS pause
    FROM changes
),
bursts AS (
    SELECT *, sum(coalesce(pause > 5000000, true)::INT) OVER (PARTITION BY id ORDER BY cdc_timestamp) AS burst
    FROM pauses
)
SELECT id, min(cdc_timestamp) AS first_change, max(cdc_timestamp) AS last_change, count(*) AS changes,
       count(*) FILTER (operation = 'u') AS updates
FROM bursts
GROUP BY id, burst
HAVING count(*) >= 2
