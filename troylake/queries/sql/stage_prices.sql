SELECT source_id, market_id, quote_date AS price_date, 'USD' AS currency,
       close_price AS price_usd_per_oz, close_price * 32150.7 AS price_usd_per_ton
FROM daily_quotes JOIN feed_catalog USING (source_id)
WHERE feed_role = 'price' AND close_price IS NOT NULL
