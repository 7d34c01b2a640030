SELECT source_id, date_trunc('month', quote_date)::DATE AS month,
       count(*) FILTER (close_price IS NULL) AS null_rows,
       count(*) FILTER (isnan(close_price)) AS nan_rows,
       count(*) FILTER (NOT isnan(close_price)) AS kept_rows,
       sum(close_price) FILTER (NOT isnan(close_price)) / kept_rows AS avg_close
FROM {typed_projection}
WHERE quote_date IS NOT NULL
GROUP BY source_id, month
