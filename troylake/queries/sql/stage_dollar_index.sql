SELECT source_id, market_id, quote_date AS market_date, close_price AS dxy_close
FROM daily_quotes JOIN feed_catalog USING (source_id)
WHERE feed_role = 'dollar_index'
