WITH held AS (
    SELECT email, id, valid_from, coalesce(valid_to, 'infinity') AS ends_at
    FROM customer_history WHERE ends_at > valid_from
)
SELECT a.email, a.id AS low_id, b.id AS high_id, min(greatest(a.valid_from, b.valid_from)) AS conflict_from
FROM held AS a JOIN held AS b
  ON a.email = b.email AND a.id < b.id AND a.valid_from < b.ends_at AND b.valid_from < a.ends_at
GROUP BY ALL
