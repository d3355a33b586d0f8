WITH RECURSIVE moves AS (
    SELECT DISTINCT seq, source.schema AS source_schema, source.table AS source_table, before.id AS old_id,
           after.id AS new_id
    FROM change_envelopes
    WHERE op = 'u' AND before.id <> after.id AND source.schema IS NOT NULL AND source.table IS NOT NULL
),
successors AS (
    SELECT m.seq, min(n.seq) AS next_seq, arg_min(n.new_id, n.seq) AS next_id
    FROM moves AS m JOIN moves AS n
      ON n.source_schema = m.source_schema AND n.source_table = m.source_table AND n.old_id = m.new_id AND m.seq < n.seq
    GROUP BY m.seq
),
walks AS (
    SELECT seq, seq AS at_seq, new_id AS at_id, 1::BIGINT AS hops FROM moves
    UNION ALL
    SELECT walks.seq, next_seq, next_id, hops + 1 FROM walks JOIN successors ON successors.seq = at_seq
)
SELECT seq, source_schema, source_table, old_id, new_id, arg_max(at_id, hops) AS final_id, max(hops) AS hops
FROM moves JOIN walks USING (seq)
GROUP BY ALL
