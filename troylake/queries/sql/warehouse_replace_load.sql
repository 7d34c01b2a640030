WITH first_load AS (
    SELECT source_id, count(*) AS held
    FROM (SELECT source_id FROM daily_quotes UNION ALL SELECT source_id FROM macro_observations)
    GROUP BY ALL
),
second_load AS (
    SELECT source_id, count(*) AS held, min(day) AS first_date, max(day) AS last_date,
           max(ingested_at) AS last_ingested_at
    FROM (
        SELECT source_id, quote_date AS day, ingested_at FROM {quote_history_ingest}
        UNION ALL SELECT source_id, period_date, ingested_at FROM {macro_series_ingest}
    )
    GROUP BY ALL
)
SELECT source_id, target_table, coalesce(first_load.held, 0) AS rows_before,
       coalesce(second_load.held, 0) AS rows_after, first_date, last_date, last_ingested_at
FROM feed_catalog LEFT JOIN first_load USING (source_id) LEFT JOIN second_load USING (source_id)
