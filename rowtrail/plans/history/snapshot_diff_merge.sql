WITH staying AS (
    SELECT old.seq, old.opened_commit, old.id
    FROM customer_history AS old JOIN source_customers AS dump
      ON old.is_current AND old.id = dump.id AND old.name = dump.name AND old.email = dump.email
     AND old.created_at IS NOT DISTINCT FROM dump.created_at AND old.updated_at IS NOT DISTINCT FROM dump.updated_at
    QUALIFY row_number() OVER (PARTITION BY old.id ORDER BY old.seq DESC, old.opened_commit DESC) = 1
)
SELECT seq, old.id, name, email, created_at, updated_at, valid_from,
       CASE WHEN old.is_current
      AND staying.id IS NULL THEN TIMESTAMPTZ '2025-03-01 00:00:00+00' ELSE valid_to END AS valid_to,
       staying.id IS NOT NULL AS is_current
FROM customer_history AS old LEFT JOIN staying USING (seq, opened_commit)
UNION ALL
SELECT NULL, id, name, email, created_at, updated_at, TIMESTAMPTZ '2025-03-01 00:00:00+00', NULL, true
FROM source_customers WHERE id NOT IN (SELECT id FROM staying)
