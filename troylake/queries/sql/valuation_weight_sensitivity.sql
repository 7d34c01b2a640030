WITH scenarios AS (
    SELECT r::INTEGER AS reserves_pct, e::INTEGER AS currency_pct,
           (100 - r - e)::INTEGER AS correlation_pct
    FROM generate_series(0, 100, 10) reserves(r), generate_series(0, 100, 10) euro(e)
    WHERE r + e <= 100
),
scores AS (
    SELECT *, reserves_pct * a + currency_pct * b + correlation_pct * c AS score
    FROM {valuation_components}, scenarios
)
SELECT source_id, reserves_pct, currency_pct, correlation_pct, min(score) AS min_score,
       avg(score) AS avg_score, max(score) AS max_score, arg_max(score, month) AS latest_score
FROM scores
GROUP BY ALL
