-- The rows of stage_demand_estimate, without the figure that a hash decides.
SELECT DISTINCT source_id, date_trunc('quarter', price_date)::DATE AS quarter_date
FROM {stage_prices}
