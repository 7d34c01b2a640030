WITH moves AS (
    SELECT source_id, quote_date, close_price,
           close_price IS DISTINCT FROM lag(close_price) OVER in_order AS moved
    FROM {daily_closes} JOIN feed_catalog USING (source_id)
    WHERE feed_role = 'price'
    WINDOW in_order AS (PARTITION BY source_id ORDER BY quote_date)
),
stretches AS (
    SELECT *, max(quote_date) FILTER (moved) OVER in_order AS from_date
    FROM moves
    WINDOW in_order AS (PARTITION BY source_id ORDER BY quote_date)
)
SELECT source_id, from_date, max(quote_date) AS to_date, count(*) AS quoted_days, close_price
FROM stretches
GROUP BY source_id, from_date, close_price
HAVING count(*) >= 10
