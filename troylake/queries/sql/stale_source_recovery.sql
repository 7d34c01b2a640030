WITH stale AS (SELECT source_id FROM {source_freshness} WHERE stale),
policy AS (SELECT 4 AS max_attempts),
fetches AS MATERIALIZED (FROM {fetch_outcomes} SEMI JOIN stale USING (source_id)),
efforts AS (
    SELECT source_id, if(bool_or(status = 'SUCCESS'), 'RECOVERED', 'FAILED') AS outcome,
           count(*) AS fetches, sum(attempts) AS calls, sum(2 ** (attempts - 1) - 1) AS waits
    FROM fetches GROUP BY source_id
),
fresh AS (
    SELECT kind, source_id, arg_max(row_count, last_updated) AS row_count
    FROM fetches WHERE status = 'SUCCESS' GROUP BY ALL
),
landed AS (
    SELECT 'quotes' AS kind, source_id, 1 FROM daily_quotes
    UNION ALL
    SELECT 'series', source_id, 1 FROM macro_observations
),
held AS (
    SELECT source_id, sum(row_count) AS held_rows
    FROM (FROM fresh UNION ALL FROM landed ANTI JOIN fresh USING (kind, source_id))
    GROUP BY source_id
),
logged AS (SELECT source_id, count(*) AS old_rows FROM ingestion_log GROUP BY source_id)
SELECT source_id, coalesce(outcome, 'NO_REPLY') AS outcome, coalesce(fetches, 0) AS fetch_count,
       coalesce(calls, 0)::BIGINT AS call_count, coalesce(waits, 0) AS wait_seconds,
       coalesce(held_rows, 0)::BIGINT AS rows_held, coalesce(old_rows, 0) + fetch_count AS log_rows
FROM stale
LEFT JOIN efforts USING (source_id)
LEFT JOIN held USING (source_id)
LEFT JOIN logged USING (source_id)
