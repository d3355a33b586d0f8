WITH kept AS (
    SELECT * FROM customer_history WHERE name IS NOT NULL OR email IS NOT NULL
    QUALIFY opened_commit = max(opened_commit) OVER (PARTITION BY seq)
),
cut AS (
    SELECT *, least(valid_to, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from, seq)) AS ends_at FROM kept
)
SELECT seq, id, name, email, created_at, updated_at, valid_from,
       CASE WHEN ends_at < valid_from THEN valid_from ELSE ends_at END AS valid_to, ends_at IS NULL AS is_current
FROM cut
