WITH loads AS (
    SELECT source_id, period_date, ingested_at AS valid_from, max(obs_value) AS obs_value
    FROM macro_observations
    WHERE period_date IS NOT NULL AND obs_value IS NOT NULL
    GROUP BY ALL
),
revisions AS (
    FROM loads
    QUALIFY obs_value IS DISTINCT FROM
            lag(obs_value) OVER (PARTITION BY source_id, period_date ORDER BY valid_from)
)
SELECT source_id, period_date, row_number() OVER w::INTEGER AS vintage_no, obs_value, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM revisions
WINDOW w AS (PARTITION BY source_id, period_date ORDER BY valid_from)
