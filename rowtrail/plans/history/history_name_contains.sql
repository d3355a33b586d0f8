SELECT seq, opened_commit, id, name, email, created_at, updated_at, valid_from, valid_to, is_current
FROM customer_history
WHERE contains(name, 'John')
