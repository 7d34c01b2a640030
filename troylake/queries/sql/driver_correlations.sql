WITH levels AS (
    SELECT market_id, feed_role AS driver, date_trunc('month', quote_date)::DATE AS month,
           avg(close_price) AS level
    FROM daily_quotes JOIN feed_catalog USING (source_id)
    WHERE feed_role IN ('etf', 'dollar_index', 'yield_10y', 'equity_index', 'crude_oil')
      AND close_price IS NOT NULL
    GROUP BY ALL
),
fits AS (
    SELECT source_id, driver, count(*)::INTEGER AS month_count,
           corr(avg_price, level) AS r, regr_slope(avg_price, level) AS b,
           max(avg_price) - min(avg_price) > 1e-9 * max(abs(avg_price))
               AND max(level) - min(level) > 1e-9 * max(abs(level)) AS both_vary
    FROM {monthly_mean_prices} JOIN levels USING (market_id, month)
    GROUP BY source_id, driver
)
SELECT source_id, driver, month_count,
       if(both_vary, r, NULL) AS correlation, if(both_vary, b, NULL) AS slope
FROM fits
WHERE month_count >= 12
