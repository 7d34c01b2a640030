SELECT source_id, month, avg_price, avg_rate,
       corr(avg_price, avg_rate) OVER last_12 AS rolling_corr_12m
FROM {monthly_mean_prices} JOIN {monthly_real_rates} USING (market_id, month)
WINDOW last_12 AS (PARTITION BY source_id ORDER BY month ROWS 11 PRECEDING)
QUALIFY max(avg_price) OVER last_12 - min(avg_price) OVER last_12
            > 1e-9 * max(abs(avg_price)) OVER last_12
    AND max(avg_rate) OVER last_12 - min(avg_rate) OVER last_12
            > 1e-9 * max(abs(avg_rate)) OVER last_12
