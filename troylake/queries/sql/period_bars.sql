SELECT source_id, grain, date_trunc(grain, quote_date)::DATE AS period_start,
       arg_min(close_price, quote_date) AS first_close, max(close_price) AS max_close,
       min(close_price) AS min_close, arg_max(close_price, quote_date) AS last_close,
       avg(close_price) AS avg_close, count(*) AS quoted_days
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM {daily_closes})
GROUP BY ALL
