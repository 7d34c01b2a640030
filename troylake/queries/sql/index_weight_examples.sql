-- The months that fitted_index_weights fits.
SELECT market_id, scores.*, (return_12m > 1e-9)::DOUBLE AS label
FROM {valuation_without_lookahead} scores
JOIN {monthly_returns} later
    ON later.source_id = scores.source_id AND later.month = scores.month + INTERVAL 12 MONTH
WHERE return_12m IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY market_id) >= 24
