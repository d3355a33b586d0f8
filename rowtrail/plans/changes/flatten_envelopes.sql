SELECT seq, source.schema AS source_schema, source.table AS source_table, coalesce(after.id, before.id) AS id,
       after.name AS name, after.email AS email,
       CASE WHEN after.created_at BETWEEN -62135596800000000 AND 253402300799999999
            THEN make_timestamptz(after.created_at) END AS created_at,
       CASE WHEN after.updated_at BETWEEN -62135596800000000 AND 253402300799999999
            THEN make_timestamptz(after.updated_at) END AS updated_at,
       op AS operation,
       CASE WHEN ts_ms BETWEEN -62135596800000
      AND 253402300799999 THEN make_timestamptz(ts_ms * 1000) END AS cdc_timestamp
FROM change_envelopes
