WITH checked AS (
    SELECT seq, opened_commit, id, [
        CASE WHEN valid_to < valid_from THEN 'reversed' END,
        CASE WHEN valid_to = valid_from THEN 'empty' END,
        CASE WHEN is_current = (valid_to IS NOT NULL) THEN 'flag_mismatch' END,
        CASE WHEN is_current AND count(*) FILTER (is_current) OVER (PARTITION BY id) > 1 THEN 'several_open' END,
        CASE WHEN opened_commit > min(opened_commit) OVER (PARTITION BY seq) THEN 'repeated_change' END,
        CASE WHEN name IS NULL AND email IS NULL THEN 'blank' END,
        CASE WHEN coalesce(valid_to > valid_from, true) AND EXISTS (
            SELECT 1 FROM customer_history AS e
            WHERE e.id = h.id AND (e.valid_from, e.seq, e.opened_commit) < (h.valid_from, h.seq, h.opened_commit)
              AND coalesce(e.valid_to > h.valid_from, true)) THEN 'overlap' END] AS problems
    FROM customer_history AS h
)
SELECT * FROM (SELECT seq, opened_commit, unnest(problems) AS problem, id FROM checked) WHERE problem IS NOT NULL
