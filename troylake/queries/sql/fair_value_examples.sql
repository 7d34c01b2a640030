-- The months that fair_value_regression fits.
SELECT source_id, month, avg_price, avg_rate, avg_dxy, avg_yield_10y
FROM {monthly_mean_prices} JOIN {macro_conditions} USING (market_id, month)
QUALIFY count(*) OVER (PARTITION BY source_id) >= 24
