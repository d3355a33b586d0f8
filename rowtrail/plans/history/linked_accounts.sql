WITH RECURSIVE held AS (
    SELECT DISTINCT id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS link
    FROM customer_history WHERE link <> ''
),
edges AS (
    SELECT DISTINCT a.id, b.id AS other FROM held AS a JOIN held AS b USING (link)
),
reached AS (
    SELECT id, id AS other FROM customer_history
    UNION
    SELECT reached.id, edges.other FROM reached JOIN edges ON edges.id = reached.other
)
SELECT id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size FROM reached GROUP BY id
