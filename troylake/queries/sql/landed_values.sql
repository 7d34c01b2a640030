SELECT 'daily_quotes' AS table_name, source_id, quote_date AS day, close_price AS measure
FROM daily_quotes
UNION ALL
SELECT 'macro_observations', source_id, period_date, obs_value FROM macro_observations
