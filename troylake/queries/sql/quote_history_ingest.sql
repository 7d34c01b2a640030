WITH fresh AS (SELECT * EXCLUDE (is_latest) FROM {fetched_quotes} WHERE is_latest)
SELECT * FROM daily_quotes WHERE source_id NOT IN (SELECT source_id FROM fresh)
UNION ALL BY NAME
SELECT * FROM fresh
