WITH prices AS (
    SELECT source_id, date_trunc('month', quote_date)::DATE AS month, market_id,
           avg(close_price) AS avg_price
    FROM {daily_closes} JOIN feed_catalog USING (source_id)
    WHERE feed_role = 'price' AND close_price > 0
    GROUP BY ALL
),
rates AS {monthly_real_rates}
SELECT p.*, p.avg_price / p1.avg_price - 1 AS return_1m,
       p.avg_price / p12.avg_price - 1 AS return_12m, r.avg_rate - r1.avg_rate AS rate_change
FROM prices p
LEFT JOIN prices p1 ON p1.source_id = p.source_id AND p1.month = p.month - INTERVAL 1 MONTH
LEFT JOIN prices p12 ON p12.source_id = p.source_id AND p12.month = p.month - INTERVAL 12 MONTH
LEFT JOIN rates r ON r.market_id = p.market_id AND r.month = p.month
LEFT JOIN rates r1 ON r1.market_id = p.market_id AND r1.month = p.month - INTERVAL 1 MONTH
