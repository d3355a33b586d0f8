WITH changes AS (
    SELECT DISTINCT * FROM customer_changes
    WHERE cdc_timestamp IS NOT NULL AND (operation = 't' OR (operation IN ('c', 'r', 'u', 'd') AND id IS NOT NULL))
),
eras AS (
    SELECT *, sum((operation = 't')::INT) OVER (ORDER BY seq) AS era FROM changes
),
truncates AS (
    SELECT era - 1 AS era, cdc_timestamp AS truncated_at FROM eras WHERE operation = 't'
),
keyed AS (
    SELECT *, lag(operation, 1, 'd') OVER (PARTITION BY id, era ORDER BY seq) AS previous
    FROM eras WHERE operation <> 't'
),
effective AS (
    SELECT *, lead(cdc_timestamp) OVER (PARTITION BY id, era ORDER BY seq) AS next_at
    FROM keyed WHERE operation IN ('u', 'd') OR previous = 'd'
)
SELECT seq, id, name, email, created_at, updated_at, cdc_timestamp AS valid_from,
       coalesce(next_at, truncated_at) AS valid_to, valid_to IS NULL AS is_current
FROM effective LEFT JOIN truncates USING (era)
WHERE operation <> 'd'
