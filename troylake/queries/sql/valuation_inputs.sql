SELECT source_id, month, avg_gold_price_usd, total_gold_reserves_tonnes AS reserves,
       1 / nullif(avg_fx_usd_eur, 0) AS eur_per_usd, (1 - rolling_corr_12m) / 2 AS haven
FROM {market_summary}
WHERE rolling_corr_12m + avg_fx_usd_eur + total_gold_reserves_tonnes IS NOT NULL
