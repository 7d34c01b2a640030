-- What approx_feed_coverage estimates.
SELECT grain, date_trunc(nullif(grain, 'all'), quote_date)::DATE AS period_start,
       count(*) AS row_count, count(DISTINCT source_id) AS source_count,
       count(DISTINCT (source_id, quote_date)) AS source_day_count
FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM daily_quotes)
WHERE quote_date IS NOT NULL AND close_price IS NOT NULL
GROUP BY ALL
