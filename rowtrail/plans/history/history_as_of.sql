SELECT seq, opened_commit, id, name, email, created_at, updated_at, valid_from, valid_to
FROM customer_history
WHERE valid_from <= TIMESTAMPTZ '2025-02-01 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2025-02-01 00:00:00+00')
