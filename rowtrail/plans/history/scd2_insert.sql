WITH newest AS (
    SELECT * FROM customer_changes
    WHERE operation IN ('c', 'r') AND id IS NOT NULL AND cdc_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, operation ORDER BY cdc_timestamp DESC, seq DESC) = 1
)
SELECT seq, id, name, email, created_at, updated_at, valid_from, valid_to, is_current FROM customer_history
UNION ALL
SELECT seq, id, name, email, created_at, updated_at, cdc_timestamp, NULL, true FROM newest
WHERE id NOT IN (SELECT id FROM customer_history WHERE is_current)
