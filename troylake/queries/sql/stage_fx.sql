SELECT source_id, market_id, period_date AS observation_date, obs_value AS usd_per_eur,
       provider || ': ' || source_id AS source
FROM macro_observations JOIN feed_catalog USING (source_id)
WHERE feed_role = 'fx' AND obs_value IS NOT NULL
