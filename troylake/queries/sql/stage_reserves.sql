SELECT source_id, market_id, period_date AS observation_date,
       obs_value * 1e6 AS gold_reserves_ozt, obs_value * 1e6 / 32150.7 AS gold_reserves_tonnes,
       provider || ': ' || source_id AS source
FROM macro_observations JOIN feed_catalog USING (source_id)
WHERE feed_role = 'reserves' AND obs_value IS NOT NULL
