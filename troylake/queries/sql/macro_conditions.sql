-- The points that macro_regime_clusters sorts.
WITH quoted AS (
    SELECT market_id, date_trunc('month', quote_date)::DATE AS month,
           avg(close_price) FILTER (feed_role = 'dollar_index') AS avg_dxy,
           avg(close_price) FILTER (feed_role = 'yield_10y') AS avg_yield_10y
    FROM daily_quotes JOIN feed_catalog USING (source_id)
    GROUP BY ALL
)
SELECT market_id, month, avg_rate, avg_dxy, avg_yield_10y
FROM {monthly_real_rates} JOIN quoted USING (market_id, month)
WHERE avg_dxy IS NOT NULL AND avg_yield_10y IS NOT NULL
