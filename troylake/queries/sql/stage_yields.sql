SELECT source_id, market_id, quote_date AS market_date, close_price AS yield_10y
FROM daily_quotes JOIN feed_catalog USING (source_id)
WHERE feed_role = 'yield_10y'
