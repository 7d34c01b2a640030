WITH runs AS (
    SELECT source_id, last_updated, bool_and(status = 'FAILED') AS failed
    FROM ingestion_log
    GROUP BY ALL
),
numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER in_order AS good_runs_before,
           lead(last_updated) OVER in_order AS next_run
    FROM runs
    WINDOW in_order AS (PARTITION BY source_id ORDER BY last_updated)
)
SELECT source_id, min(last_updated) AS started_at, max(last_updated) AS last_failed_at,
       count(*) AS failed_runs, last(next_run ORDER BY last_updated) AS recovered_at
FROM numbered
WHERE failed
GROUP BY source_id, good_runs_before
