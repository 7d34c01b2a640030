WITH drivers AS (
    SELECT market_id, date_trunc('month', quote_date)::DATE AS month,
           sum(close_price) FILTER (feed_role = 'etf') AS total_etf_flow_usd_mn,
           avg(close_price) FILTER (feed_role = 'dollar_index') AS avg_dxy,
           avg(close_price) FILTER (feed_role = 'yield_10y') AS avg_yield_10y
    FROM daily_quotes JOIN feed_catalog USING (source_id)
    GROUP BY ALL
)
SELECT source_id, month AS market_month, avg_price AS gold_price_usd,
       total_etf_flow_usd_mn, avg_dxy, avg_yield_10y
FROM {monthly_mean_prices} LEFT JOIN drivers USING (market_id, month)
