SELECT * EXCLUDE (market_id),
       rank() OVER (PARTITION BY source_id ORDER BY price_date DESC) AS date_rank
FROM {stage_prices}
WHERE price_date BETWEEN '2019-03-15' AND '2025-09-01'
