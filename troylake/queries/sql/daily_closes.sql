SELECT source_id, quote_date, close_price, ingested_at
FROM daily_quotes
WHERE quote_date IS NOT NULL AND close_price IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source_id, quote_date ORDER BY ingested_at DESC, close_price DESC
) = 1
