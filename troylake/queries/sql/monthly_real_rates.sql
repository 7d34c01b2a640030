SELECT market_id, date_trunc('month', observation_date)::DATE AS month,
       avg(real_rate_10y) AS avg_rate
FROM {stage_real_rates}
WHERE observation_date IS NOT NULL
GROUP BY ALL
