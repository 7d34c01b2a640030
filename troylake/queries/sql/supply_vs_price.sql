SELECT source_id, market_year, tonnes AS total_mining_production_tonnes,
       avg(price_usd_per_oz) AS avg_gold_price_usd
FROM {stage_prices} p
JOIN {yearly_supply} s ON s.market_id = p.market_id AND s.market_year = year(p.price_date)
GROUP BY ALL
