WITH opened AS (
    SELECT opened_commit AS table_version, count(*) AS n, max(processed_at) AS commit_time
    FROM customer_history GROUP BY 1
),
closed AS (
    SELECT closed_commit AS table_version, count(*) AS n
    FROM customer_history WHERE closed_commit IS NOT NULL GROUP BY 1
),
commits AS (
    SELECT table_version, commit_time, coalesce(opened.n, 0) AS rows_opened, coalesce(closed.n, 0) AS rows_closed
    FROM opened FULL JOIN closed USING (table_version)
)
SELECT table_version, commit_time,
       CASE WHEN rows_closed = 0 THEN 'append' WHEN rows_opened = 0 THEN 'close' ELSE 'merge' END AS operation,
       rows_opened, rows_closed,
       (sum(rows_opened) OVER (ORDER BY table_version))::BIGINT AS total_rows,
       (sum(rows_opened - rows_closed) OVER (ORDER BY table_version))::BIGINT AS open_rows
FROM commits
