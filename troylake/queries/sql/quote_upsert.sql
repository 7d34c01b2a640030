WITH merged AS (
    WITH daily_quotes AS (FROM daily_quotes UNION ALL BY NAME FROM {fetched_quotes})
    FROM {daily_closes}
)
SELECT merged.*,
       CASE WHEN earlier.close_price IS NULL THEN 'inserted'
            WHEN earlier.close_price <> merged.close_price THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM merged LEFT JOIN {daily_closes} earlier USING (source_id, quote_date)
