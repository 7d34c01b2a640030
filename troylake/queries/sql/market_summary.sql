WITH economics AS (
    SELECT market_id, date_trunc('month', period_date)::DATE AS month,
           sum(obs_value) FILTER (feed_role = 'reserves') * 1e6 / 32150.7 AS tonnes,
           avg(obs_value) FILTER (feed_role = 'fx') AS fx
    FROM macro_observations JOIN feed_catalog USING (source_id)
    GROUP BY ALL
)
SELECT p.source_id, p.month, p.avg_price AS avg_gold_price_usd,
       p.avg_price * 32150.7 AS avg_gold_price_usd_ton, tonnes AS total_gold_reserves_tonnes,
       fx AS avg_fx_usd_eur, rolling_corr_12m, p.avg_price / nullif(fx, 0) AS gold_price_eur
FROM {monthly_mean_prices} p
LEFT JOIN economics USING (market_id, month)
LEFT JOIN {price_rate_correlation} c ON c.source_id = p.source_id AND c.month = p.month
WHERE p.month IS NOT NULL
