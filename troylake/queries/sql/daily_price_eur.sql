WITH rates AS (
    SELECT market_id, observation_date AS fx_date, avg(usd_per_eur) AS usd_per_eur
    FROM {stage_fx}
    WHERE observation_date IS NOT NULL
    GROUP BY ALL
)
SELECT source_id, price_date, price_usd_per_oz, fx_date, usd_per_eur,
       price_usd_per_oz / nullif(usd_per_eur, 0) AS price_eur_per_oz
FROM {stage_prices} p
ASOF LEFT JOIN rates ON rates.market_id = p.market_id AND price_date >= fx_date
WHERE price_date IS NOT NULL
