SELECT seq, concat_ws('.', 'cdc', source.schema, source.table) AS topic, op, coalesce(after.id, before.id) AS id
FROM change_envelopes
WHERE source.schema = 'public' AND source.table = 'customers'
