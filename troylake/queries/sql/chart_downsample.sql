WITH placed AS (
    SELECT *, 100 * (price_date - min(price_date) OVER w)
              // (max(price_date) OVER w - min(price_date) OVER w + 1) AS bucket
    FROM {stage_prices}
    WHERE price_date IS NOT NULL
    WINDOW w AS (PARTITION BY source_id)
)
SELECT source_id, bucket::INTEGER AS bucket_no, min(price_date) AS from_date,
       max(price_date) AS to_date, min(price_usd_per_oz) AS min_price,
       max(price_usd_per_oz) AS max_price, avg(price_usd_per_oz) AS avg_price, count(*) AS row_count
FROM placed
GROUP BY ALL
