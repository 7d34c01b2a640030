WITH runs AS (
    SELECT *, max(last_updated) FILTER (status = 'SUCCESS') OVER (PARTITION BY source_id) AS success
    FROM feed_catalog LEFT JOIN ingestion_log USING (source_id)
)
SELECT source_id, max(last_updated) AS last_run_at, success AS last_success_at,
       count(*) FILTER (status = 'FAILED' AND (success IS NULL OR last_updated > success))
           AS failures_since,
       date_diff('microsecond', success, (SELECT max(last_updated) FROM ingestion_log)) / 3.6e9
           AS age_hours,
       success IS NULL OR success + INTERVAL 24 HOUR < (SELECT max(last_updated) FROM ingestion_log)
           AS stale
FROM runs
GROUP BY source_id, success
