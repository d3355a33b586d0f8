WITH newest AS (
    SELECT * FROM customer_changes
    WHERE operation IN ('d') AND id IS NOT NULL AND cdc_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1
)
SELECT old.seq, opened_commit, old.id, old.name, old.email, old.created_at, old.updated_at, valid_from,
       coalesce(newest.cdc_timestamp, valid_to) AS valid_to, is_current AND newest.seq IS NULL AS is_current
FROM customer_history AS old LEFT JOIN newest ON newest.id = old.id AND is_current
