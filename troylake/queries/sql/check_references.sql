WITH mentions AS (
    SELECT table_name, source_id FROM {landed_values}
    UNION ALL SELECT 'ingestion_log', source_id FROM ingestion_log
),
needs AS (
    SELECT source_id, market_id,
           unnest(['real_rate', 'fx', 'reserves', 'etf', 'dollar_index', 'yield_10y']) AS feed_role
    FROM feed_catalog c
    WHERE c.feed_role = 'price'
)
SELECT 'unknown_source' AS problem, source_id, table_name AS detail, count(*) AS row_count
FROM mentions ANTI JOIN feed_catalog USING (source_id)
GROUP BY ALL
UNION ALL
SELECT 'no_data', source_id, feed_role, 0
FROM feed_catalog ANTI JOIN {landed_values} USING (source_id)
UNION ALL
SELECT 'missing_driver', source_id, feed_role,
       (SELECT count(*) FROM daily_quotes q WHERE q.source_id = needs.source_id)
FROM needs ANTI JOIN (SELECT market_id, feed_role FROM feed_catalog) USING (market_id, feed_role)
