SELECT source_id, market_id, quote_date AS market_date, close_price AS sp500_close
FROM daily_quotes JOIN feed_catalog USING (source_id)
WHERE feed_role = 'equity_index'
