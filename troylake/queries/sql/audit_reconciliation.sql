WITH logged AS (
    SELECT source_id, last(row_count ORDER BY last_updated, row_count) AS logged_rows
    FROM ingestion_log
    WHERE status = 'SUCCESS'
    GROUP BY ALL
),
held AS (SELECT source_id, count(*) AS held FROM {landed_values} GROUP BY ALL)
SELECT source_id, logged_rows, coalesce(held.held, 0) AS held_rows,
       held_rows - logged_rows AS row_difference,
       CASE sign(row_difference) WHEN 0 THEN 'match' WHEN 1 THEN 'more_held'
                                 WHEN -1 THEN 'fewer_held' ELSE 'unlogged' END AS verdict
FROM logged FULL JOIN held USING (source_id)
