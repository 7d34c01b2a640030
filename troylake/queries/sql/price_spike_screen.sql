SELECT source_id, quote_date, close_price, median(close_price) OVER nearby AS local_median
FROM {daily_closes} JOIN feed_catalog USING (source_id)
WHERE feed_role = 'price'
WINDOW nearby AS (
    PARTITION BY source_id ORDER BY quote_date ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
)
QUALIFY count(*) OVER nearby >= 5 AND local_median > 0
    AND (close_price > 2 * local_median OR close_price < local_median / 2)
