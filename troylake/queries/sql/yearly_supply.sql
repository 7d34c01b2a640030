SELECT market_id, production_year AS market_year, sum(production_tonnes) AS tonnes
FROM {stage_supply_estimate}
GROUP BY ALL
