WITH published AS (
    SELECT DISTINCT * FROM change_envelopes
    WHERE source.schema = 'public' AND source.table = 'customers'
      AND source.version || source.connector || source.name || source.ts_ms || source.db IS NOT NULL
      AND (before IS NULL OR before.id || before.name || before.email IS NOT NULL)
      AND (after IS NULL OR after.id || after.name || after.email IS NOT NULL)
),
changes AS (
    SELECT seq, coalesce(after.id, before.id) AS id, after.name AS name, after.email AS email, op AS operation,
           CASE WHEN after.created_at BETWEEN -62135596800000000 AND 253402300799999999
                THEN make_timestamptz(after.created_at) END AS created_at,
           CASE WHEN after.updated_at BETWEEN -62135596800000000 AND 253402300799999999
                THEN make_timestamptz(after.updated_at) END AS updated_at,
           make_timestamptz(ts_ms * 1000) AS cdc_timestamp
    FROM published
    WHERE ts_ms IS NOT NULL AND (op = 't' OR (op IN ('c', 'r', 'u', 'd') AND id IS NOT NULL))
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
SELECT seq AS lsn, id, name, email, created_at, updated_at, cdc_timestamp AS valid_from,
       coalesce(next_at, truncated_at) AS valid_to, valid_to IS NULL AS is_current
FROM effective LEFT JOIN truncates USING (era)
WHERE operation <> 'd'
