-- The months that price_direction_classifier and price_forecast score, and what followed them.
WITH returns AS {monthly_returns}
SELECT r.source_id, r.month, later.return_1m > 1e-9 AS went_up, r.avg_price,
       later.avg_price AS next_price
FROM returns r
LEFT JOIN returns later
    ON later.source_id = r.source_id AND later.month = r.month + INTERVAL 1 MONTH
WHERE r.return_1m IS NOT NULL AND r.month >= '2023-12-01'
