WITH later AS (WITH daily_quotes AS {quote_history_ingest} FROM {daily_closes})
SELECT source_id, quote_date,
       CASE WHEN earlier.close_price IS NULL THEN 'added'
            WHEN later.close_price IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       earlier.close_price AS old_close, later.close_price AS new_close
FROM {daily_closes} earlier FULL JOIN later USING (source_id, quote_date)
WHERE earlier.close_price IS DISTINCT FROM later.close_price
