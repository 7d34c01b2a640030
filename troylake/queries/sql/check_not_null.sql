WITH cells(table_name, source_id, column_name, missing, ingested_at) AS (
    SELECT 'daily_quotes', source_id, unnest(['quote_date', 'close_price', 'volume']),
           unnest([quote_date IS NULL, close_price IS NULL, volume IS NULL]), ingested_at
    FROM daily_quotes
    UNION ALL
    SELECT 'macro_observations', source_id, unnest(['period_date', 'obs_value']),
           unnest([period_date IS NULL, obs_value IS NULL]), ingested_at
    FROM macro_observations
)
SELECT table_name, source_id, column_name, count(*) FILTER (missing) AS failures,
       count(*) AS row_count, max(ingested_at) FILTER (missing) AS last_ingested_at
FROM cells
GROUP BY table_name, source_id, column_name
HAVING bool_or(missing)
