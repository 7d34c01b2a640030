-- Undated prices form a row with a null month.
SELECT source_id, market_id, date_trunc('month', price_date)::DATE AS month,
       avg(price_usd_per_oz) AS avg_price, count(*) AS quote_count
FROM {stage_prices}
GROUP BY ALL
