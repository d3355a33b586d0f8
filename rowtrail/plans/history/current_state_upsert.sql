WITH writes AS (
    SELECT *, 'r' AS operation FROM source_customers
    UNION ALL BY NAME
    SELECT * FROM customer_changes WHERE operation IN ('c', 'r', 'u', 'd') AND id IS NOT NULL
)
SELECT id, name, email, created_at, updated_at, seq AS last_seq
FROM writes
WHERE NOT EXISTS (SELECT 1 FROM customer_changes AS t WHERE t.operation = 't' AND coalesce(t.seq > writes.seq, true))
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC NULLS LAST) = 1 AND operation <> 'd'
