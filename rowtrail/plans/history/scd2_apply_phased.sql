WITH changes AS (
    SELECT DISTINCT * FROM customer_changes
    WHERE cdc_timestamp IS NOT NULL AND (operation = 't' OR (operation IN ('c', 'r', 'u', 'd') AND id IS NOT NULL))
),
staged AS (
    SELECT *, batch_id * 4 + CASE operation WHEN 'u' THEN 1 WHEN 'd' THEN 2 ELSE 3 END AS step
    FROM changes WHERE operation <> 't'
    QUALIFY row_number() OVER (PARTITION BY batch_id, id, operation ORDER BY cdc_timestamp DESC, seq DESC) = 1
),
truncates AS (
    SELECT batch_id * 4 AS step, arg_min(cdc_timestamp, seq) AS cdc_timestamp
    FROM changes WHERE operation = 't' GROUP BY batch_id
),
steps AS (
    SELECT id, step, operation, cdc_timestamp FROM staged
    UNION ALL
    SELECT unnest((SELECT list(id) FROM (SELECT id FROM staged UNION SELECT id FROM customer_history))),
           step, 'd', cdc_timestamp
    FROM truncates
),
opened AS (
    SELECT * FROM staged AS s
    WHERE operation = 'u' OR (operation <> 'd' AND NOT coalesce(
        (SELECT arg_max(e.operation, e.step) <> 'd' FROM steps AS e WHERE e.id = s.id AND e.step < s.step),
        id IN (SELECT id FROM customer_history WHERE is_current)))
),
closings AS (
    SELECT id, step, cdc_timestamp AS closed_at FROM steps WHERE operation IN ('u', 'd')
)
SELECT seq, old.id, name, email, created_at, updated_at, valid_from,
       coalesce(closed_at, valid_to) AS valid_to, is_current AND closed_at IS NULL AS is_current
FROM customer_history AS old
LEFT JOIN (SELECT id, arg_min(closed_at, step) AS closed_at FROM closings GROUP BY id) AS c
  ON c.id = old.id AND is_current
UNION ALL
SELECT seq, opened.id, name, email, created_at, updated_at, cdc_timestamp, closed_at, closed_at IS NULL
FROM opened ASOF LEFT JOIN closings ON closings.id = opened.id AND opened.step < closings.step
