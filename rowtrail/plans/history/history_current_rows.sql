SELECT seq, opened_commit, id, name, email, created_at, updated_at, valid_from
FROM customer_history
WHERE is_current
