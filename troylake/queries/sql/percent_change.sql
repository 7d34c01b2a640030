SELECT source_id, quote_date, ingested_at, close_price,
       lag(close_price, 1, close_price) OVER (
           PARTITION BY source_id ORDER BY quote_date, ingested_at, close_price
       ) AS previous_close,
       100 * (close_price - previous_close) / nullif(previous_close, 0) AS change_pct
FROM daily_quotes
WHERE quote_date IS NOT NULL AND close_price IS NOT NULL
