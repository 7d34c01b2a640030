WITH prices AS {monthly_returns},
scores AS (
    SELECT source_id, month, unnest([1, 3, 12]) AS horizon_months,
           least(greatest(floor(round(valuation_score, 6) / 10), 0), 9)::INTEGER AS score_band
    FROM {valuation_without_lookahead}
)
SELECT score_band, horizon_months, count(*) AS cases,
       avg(later.avg_price / now.avg_price - 1) AS mean_return,
       median(later.avg_price / now.avg_price - 1) AS median_return
FROM scores s
JOIN prices now ON now.source_id = s.source_id AND now.month = s.month
JOIN prices later
    ON later.source_id = s.source_id AND later.month = s.month + to_months(horizon_months)
GROUP BY ALL
