WITH stored AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS open_rows FROM customer_history WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY id) = 1
),
compared AS (
    SELECT id, open_rows, dump.id IS NOT NULL AS in_source, concat_ws(',',
        CASE WHEN stored.name IS DISTINCT FROM dump.name THEN 'name' END,
        CASE WHEN stored.email IS DISTINCT FROM dump.email THEN 'email' END,
        CASE WHEN stored.created_at IS DISTINCT FROM dump.created_at THEN 'created_at' END,
        CASE WHEN stored.updated_at IS DISTINCT FROM dump.updated_at THEN 'updated_at' END) AS differing
    FROM stored FULL JOIN source_customers AS dump USING (id)
)
SELECT id,
       CASE WHEN compared.open_rows IS NULL THEN 'missing' WHEN NOT in_source THEN 'extra'
            WHEN compared.open_rows > 1 THEN 'several_open'
            WHEN differing <> '' THEN 'differs' ELSE 'match' END AS status,
       coalesce(compared.open_rows, 0) AS open_rows,
       CASE WHEN status = 'differs' THEN differing END AS changed_columns
FROM compared
