SELECT source_id, quote_date, close_price, volume, ingested_at,
       CASE WHEN feed_role IS NULL THEN 'unknown_source'
            WHEN quote_date IS NULL THEN 'null_date'
            WHEN feed_role = 'price' AND close_price < 0 THEN 'negative_price' END AS reject_reason
FROM daily_quotes LEFT JOIN feed_catalog USING (source_id)
