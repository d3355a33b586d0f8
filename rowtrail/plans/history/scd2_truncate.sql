WITH first_truncate AS (
    SELECT arg_min(cdc_timestamp, seq) AS truncated_at
    FROM customer_changes WHERE operation = 't' AND cdc_timestamp IS NOT NULL
)
SELECT seq, opened_commit, id, name, email, created_at, updated_at, valid_from,
       coalesce(truncated_at, valid_to) AS valid_to, is_current AND truncated_at IS NULL AS is_current
FROM customer_history LEFT JOIN first_truncate ON is_current
