SELECT source_id, min(price_date) AS first_date, max(price_date) AS last_date
FROM {stage_prices}
WHERE price_date IS NOT NULL
GROUP BY ALL
