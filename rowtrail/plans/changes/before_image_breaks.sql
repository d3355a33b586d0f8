WITH changes AS (
    SELECT DISTINCT seq, op, before, after, source.schema AS source_schema, source.table AS source_table,
           coalesce(after.id, before.id) AS row_key
    FROM change_envelopes WHERE op IN ('c', 'r', 'u', 'd')
),
paired AS (
    SELECT c.seq, c.source_schema, c.source_table, c.before AS old_image, p.seq AS previous_seq, p.after AS last_image
    FROM changes AS c ASOF JOIN changes AS p
      ON p.source_schema = c.source_schema AND p.source_table = c.source_table AND p.row_key = c.before.id
     AND c.seq > p.seq
    WHERE c.op IN ('u', 'd')
)
SELECT seq, source_schema, source_table, old_image.id AS id, previous_seq,
       CASE WHEN last_image IS NULL THEN 'missing_create' ELSE 'missing_update' END AS problem
FROM paired
WHERE last_image IS NULL
   OR last_image.name IS DISTINCT FROM old_image.name OR last_image.email IS DISTINCT FROM old_image.email
