SELECT source_id, month, quote_count, avg_price AS avg_gold_price_usd,
       avg_price * 32150.7 AS avg_gold_price_usd_ton
FROM {monthly_mean_prices}
WHERE month IS NOT NULL
