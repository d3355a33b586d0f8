WITH changes AS (
    SELECT DISTINCT seq, source.schema AS source_schema, source.table AS source_table, op,
           coalesce(after.id, before.id) AS id, before.id AS old_id, after.name AS name, after.email AS email,
           make_timestamptz(source.ts_ms * 1000) AS changed_at
    FROM change_envelopes
    WHERE source.schema IS NOT NULL AND source.table IS NOT NULL AND source.ts_ms IS NOT NULL
),
eras AS (
    SELECT *, sum((op = 't')::INT) OVER (PARTITION BY source_schema, source_table ORDER BY seq) AS era
    FROM changes
),
truncates AS (
    SELECT source_schema, source_table, era - 1 AS era, changed_at AS truncated_at FROM eras WHERE op = 't'
),
events AS (
    SELECT * FROM eras WHERE op IN ('c', 'r', 'u', 'd') AND id IS NOT NULL
    UNION ALL
    SELECT * REPLACE ('d' AS op, old_id AS id) FROM eras WHERE op = 'u' AND old_id <> id
),
keyed AS (
    SELECT *, lag(op, 1, 'd') OVER (PARTITION BY source_schema, source_table, id, era ORDER BY seq) AS previous
    FROM events
),
effective AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY source_schema, source_table, id, era ORDER BY seq) AS next_at
    FROM keyed WHERE op IN ('u', 'd') OR previous = 'd'
)
SELECT seq, source_schema, source_table, id, name, email, changed_at AS valid_from,
       coalesce(next_at, truncated_at) AS valid_to, valid_to IS NULL AS is_current
FROM effective LEFT JOIN truncates USING (source_schema, source_table, era)
WHERE op <> 'd'
