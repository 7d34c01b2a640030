SELECT source_id, max(quote_date) AS price_date, arg_min(close_price, recency) AS latest_price,
       arg_max(close_price, recency) AS previous_price,
       100 * (latest_price - previous_price) / nullif(previous_price, 0) AS price_change_pct
FROM {latest_rows} JOIN feed_catalog USING (source_id)
WHERE feed_role = 'price'
GROUP BY source_id
