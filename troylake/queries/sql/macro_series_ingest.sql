WITH fresh AS (
    SELECT source_id, fetched_at, unnest(points) AS entry
    FROM series_responses JOIN {successful_fetches} USING (source_id, fetched_at, attempt)
    WHERE kind = 'series' AND is_latest
)
SELECT source_id, period_date, obs_value, ingested_at
FROM macro_observations
WHERE source_id NOT IN (SELECT source_id FROM fresh)
UNION ALL
SELECT source_id, day, nullif(entry.obs_value, 'NaN'), fetched_at
FROM fresh LEFT JOIN {readable_dates} dates ON dates.date_text = entry.date_text
