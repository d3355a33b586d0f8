WITH lags AS (
    SELECT DISTINCT seq, source.schema AS source_schema, source.table AS source_table,
           make_timestamptz(floor(source.ts_ms / 3600000)::BIGINT * 3600000000) AS hour_start,
           ts_ms - source.ts_ms AS lag_ms
    FROM change_envelopes WHERE lag_ms IS NOT NULL
)
SELECT source_schema, source_table, hour_start, count(*) AS changes, avg(lag_ms) AS mean_lag_ms,
       list(lag_ms ORDER BY lag_ms)[(95 * count(*) + 99) // 100] AS p95_lag_ms, max(lag_ms) AS max_lag_ms
FROM lags
GROUP BY source_schema, source_table, hour_start
