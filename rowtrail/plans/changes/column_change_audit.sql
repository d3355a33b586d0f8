WITH updates AS (
    SELECT DISTINCT * FROM change_envelopes WHERE op = 'u' AND before IS NOT NULL AND after IS NOT NULL
),
fields AS (
    SELECT seq, unnest(['id', 'name', 'email', 'created_at', 'updated_at']) AS column_name,
           source.schema AS source_schema, source.table AS source_table, coalesce(after.id, before.id) AS id,
           unnest([before.id::TEXT, before.name, before.email, before.created_at::TEXT, before.updated_at::TEXT])
               AS old_value,
           unnest([after.id::TEXT, after.name, after.email, after.created_at::TEXT, after.updated_at::TEXT])
               AS new_value
    FROM updates
)
SELECT * FROM fields WHERE old_value IS DISTINCT FROM new_value
