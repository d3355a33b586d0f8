SELECT seq, opened_commit,
       CASE WHEN EXISTS (SELECT 1 FROM customer_history AS o WHERE o.id = h.id AND o.closed_commit = h.opened_commit)
            THEN 'update_new' ELSE 'insert' END AS change_type,
       opened_commit AS table_version, valid_from AS changed_at, id, name, email
FROM customer_history AS h
UNION ALL
SELECT seq, opened_commit,
       CASE WHEN EXISTS (SELECT 1 FROM customer_history AS o WHERE o.id = h.id AND o.opened_commit = h.closed_commit)
            THEN 'update_old' ELSE 'delete' END,
       closed_commit, valid_to, id, name, email
FROM customer_history AS h
WHERE closed_commit IS NOT NULL
