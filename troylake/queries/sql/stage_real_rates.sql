SELECT source_id, market_id, period_date AS observation_date, obs_value AS real_rate_10y,
       provider || ': ' || source_id AS source
FROM macro_observations JOIN feed_catalog USING (source_id)
WHERE feed_role = 'real_rate' AND obs_value IS NOT NULL
