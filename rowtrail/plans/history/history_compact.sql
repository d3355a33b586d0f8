WITH marked AS (
    SELECT *, coalesce(lag(valid_to) OVER in_order = valid_from, false)
              AND lag(name) OVER in_order IS NOT DISTINCT FROM name
              AND lag(email) OVER in_order IS NOT DISTINCT FROM email AS continues
    FROM customer_history WINDOW in_order AS (PARTITION BY id ORDER BY seq, opened_commit)
),
runs AS (
    SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY id ORDER BY seq, opened_commit) AS run FROM marked
)
SELECT seq, opened_commit, id, name, email, valid_from, last_value(valid_to) OVER whole_run AS valid_to,
       last_value(is_current) OVER whole_run AS is_current, count(*) OVER whole_run AS versions
FROM runs
WINDOW whole_run
    AS (PARTITION BY id, run ORDER BY seq, opened_commit ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY NOT continues
