WITH observed AS (
    SELECT source_id, date_trunc('month', period_date)::DATE AS month,
           avg(obs_value) AS filled_value
    FROM macro_observations
    WHERE period_date IS NOT NULL AND obs_value IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT source_id,
           unnest(
               generate_series(min(month), (SELECT max(month) FROM observed), INTERVAL 1 MONTH)
           )::DATE AS month
    FROM observed
    GROUP BY source_id
)
SELECT c.source_id, c.month, filled_value,
       date_diff('month', o.month, c.month)::INTEGER AS months_stale
FROM calendar c ASOF JOIN observed o ON o.source_id = c.source_id AND c.month >= o.month
