WITH versions AS (
    SELECT 0::BIGINT AS table_version UNION SELECT floor(max(opened_commit) / 2)::BIGINT FROM customer_history
)
SELECT table_version, seq, opened_commit, id, name, email, valid_from,
       CASE WHEN closed_commit > table_version THEN NULL ELSE valid_to END AS valid_to,
       CASE WHEN closed_commit > table_version THEN true ELSE is_current END AS is_current
FROM customer_history JOIN versions ON opened_commit <= table_version
