-- The rows of raw_positional_landing, with the value still a number.
SELECT target_table, generate_subscripts(points, 1) AS row_no, source_id, unit_label,
       unnest(points).date_text AS date_text, nullif(unnest(points).obs_value, 'NaN') AS obs_value,
       unnest(points).obs_flag AS obs_flag
FROM (
    FROM series_responses JOIN feed_catalog USING (source_id)
    WHERE attempt = 1 AND error_message IS NULL AND len(points) > 0
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY source_id)
)
