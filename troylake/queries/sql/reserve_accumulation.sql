WITH levels AS (
    SELECT source_id, date_trunc('month', period_date)::DATE AS month, market_id,
           last(obs_value ORDER BY period_date, ingested_at, obs_value) * 1e6 / 32150.7
               AS reserves_tonnes
    FROM macro_observations JOIN feed_catalog USING (source_id)
    WHERE feed_role = 'reserves' AND period_date IS NOT NULL AND obs_value IS NOT NULL
    GROUP BY ALL
),
markets AS (SELECT market_id, month, sum(reserves_tonnes) AS tonnes FROM levels GROUP BY ALL)
SELECT l.*, l.reserves_tonnes - l12.reserves_tonnes AS change_12m_tonnes,
       l.reserves_tonnes - l36.reserves_tonnes AS change_36m_tonnes,
       if(abs(tonnes) > 1e-9, l.reserves_tonnes / tonnes, NULL) AS market_share
FROM levels l
JOIN markets m ON m.market_id = l.market_id AND m.month = l.month
LEFT JOIN levels l12 ON l12.source_id = l.source_id AND l12.month = l.month - INTERVAL 12 MONTH
LEFT JOIN levels l36 ON l36.source_id = l.source_id AND l36.month = l.month - INTERVAL 36 MONTH
