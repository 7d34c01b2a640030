SELECT source_id,
       row_number() OVER (
           PARTITION BY source_id ORDER BY quote_date DESC, ingested_at DESC, close_price DESC
       )::INTEGER AS recency,
       quote_date, ingested_at, close_price
FROM daily_quotes
WHERE quote_date IS NOT NULL AND close_price IS NOT NULL
QUALIFY recency <= 2
