WITH closes AS (FROM {daily_closes} JOIN feed_catalog USING (source_id)),
dollar AS (
    SELECT market_id, quote_date, avg(close_price) AS dxy_close
    FROM closes
    WHERE feed_role = 'dollar_index'
    GROUP BY ALL
)
SELECT source_id, quote_date, close_price, dxy_close, count(*) OVER w::INTEGER AS window_rows,
       CASE WHEN max(close_price) OVER w - min(close_price) OVER w
                     > 1e-9 * max(abs(close_price)) OVER w
             AND max(dxy_close) OVER w - min(dxy_close) OVER w > 1e-9 * max(abs(dxy_close)) OVER w
            THEN corr(close_price, dxy_close) OVER w END AS rolling_corr
FROM closes JOIN dollar USING (market_id, quote_date)
WHERE feed_role = 'price'
WINDOW w AS (PARTITION BY source_id ORDER BY quote_date ROWS 59 PRECEDING)
