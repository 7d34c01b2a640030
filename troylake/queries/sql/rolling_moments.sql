SELECT source_id, month, count(*) OVER w AS n,
       sum(avg_price) OVER w AS sum_x, sum(avg_rate) OVER w AS sum_y,
       sum(avg_price * avg_price) OVER w AS sum_xx, sum(avg_rate * avg_rate) OVER w AS sum_yy,
       sum(avg_price * avg_rate) OVER w AS sum_xy
FROM {monthly_mean_prices} JOIN {monthly_real_rates} USING (market_id, month)
WINDOW w AS (PARTITION BY source_id ORDER BY month ROWS 11 PRECEDING)
