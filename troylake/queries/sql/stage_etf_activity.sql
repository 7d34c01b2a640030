SELECT source_id AS ticker, market_id, quote_date AS flow_date,
       volume::DOUBLE AS flow_tonnes, close_price AS flow_usd_mn
FROM daily_quotes JOIN feed_catalog USING (source_id)
WHERE feed_role = 'etf'
