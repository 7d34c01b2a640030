-- Needs a table policy with the one value max_attempts.
WITH calls AS (
    SELECT 'quotes' AS kind, source_id, fetched_at, attempt, error_message,
           [bar.date_text FOR bar IN bars] AS dates
    FROM quote_responses
    UNION ALL
    SELECT 'series', source_id, fetched_at, attempt, error_message,
           [point.date_text FOR point IN points]
    FROM series_responses
),
deciding AS (
    FROM calls
    WHERE attempt BETWEEN 1 AND (SELECT max_attempts FROM policy)
    WINDOW one_fetch AS (PARTITION BY kind, source_id, fetched_at)
    QUALIFY attempt = coalesce(min(attempt) FILTER (error_message IS NULL) OVER one_fetch,
                               max(attempt) OVER one_fetch)
),
misdated AS (
    SELECT DISTINCT kind, source_id, fetched_at, TRUE AS has_bad_date
    FROM (SELECT kind, source_id, fetched_at, unnest(dates) AS date_text FROM deciding)
    ANTI JOIN {readable_dates} USING (date_text)
    WHERE date_text IS NOT NULL
),
judged AS (
    SELECT *, CASE WHEN error_message IS NOT NULL THEN error_message
                   WHEN coalesce(len(dates), 0) = 0 THEN 'No data for ' || source_id
                   WHEN has_bad_date THEN 'Bad date for ' || source_id END AS failure
    FROM deciding LEFT JOIN misdated USING (kind, source_id, fetched_at)
)
SELECT kind, source_id, target_table, fetched_at AS last_updated, attempt AS attempts,
       if(failure IS NULL, len(dates), 0) AS row_count,
       if(failure IS NULL, 'SUCCESS', 'FAILED') AS status, failure AS error_message
FROM judged JOIN feed_catalog USING (source_id)
