-- What approx_price_quantiles picks from.
SELECT source_id, list(price_usd_per_oz ORDER BY price_usd_per_oz) AS prices
FROM {stage_prices}
GROUP BY ALL
