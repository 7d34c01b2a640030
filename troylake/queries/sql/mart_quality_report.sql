WITH marts AS (
    SELECT 'price_rate_correlation' AS model, * FROM {price_rate_correlation}
    UNION ALL BY NAME SELECT 'market_summary' AS model, * FROM {market_summary}
    UNION ALL BY NAME SELECT 'valuation_index' AS model, * FROM {valuation_index}
    UNION ALL BY NAME SELECT 'market_drivers' AS model, * FROM {market_drivers}
    UNION ALL BY NAME SELECT 'supply_vs_price' AS model, * FROM {supply_vs_price}
),
cells AS (
    FROM (
        SELECT * REPLACE (epoch(month) AS month, epoch(market_month) AS market_month,
                          market_year::DOUBLE AS market_year)
        FROM marts
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (model, source_id))))
),
bounds(column_name, low, high) AS (
    VALUES ('rolling_corr_12m', -1.01, 1.01),
           ('valuation_score', 0, 100),
           ('total_mining_production_tonnes', 0, NULL)
),
failed(model, column_name, check_name) AS (
    SELECT model, column_name, 'not_null' FROM cells WHERE cell IS NULL
    UNION ALL SELECT model, column_name, 'accepted_range' FROM cells JOIN bounds USING (column_name)
              WHERE low - cell > 1e-9 OR cell - high > 1e-9
    UNION ALL SELECT model, column_name, 'unique' FROM cells WHERE cell IS NOT NULL
              GROUP BY model, column_name, source_id, cell HAVING count(*) > 1
),
declared(model, column_name, check_names) AS (
    VALUES ('price_rate_correlation', 'month', ['not_null', 'unique']),
           ('price_rate_correlation', 'avg_price', ['not_null']),
           ('price_rate_correlation', 'avg_rate', ['not_null']),
           ('price_rate_correlation', 'rolling_corr_12m', ['not_null', 'accepted_range']),
           ('market_summary', 'month', ['not_null', 'unique']),
           ('market_summary', 'avg_gold_price_usd', ['not_null']),
           ('valuation_index', 'month', ['not_null', 'unique']),
           ('valuation_index', 'avg_gold_price_usd', ['not_null']),
           ('valuation_index', 'valuation_score', ['not_null', 'accepted_range']),
           ('market_drivers', 'market_month', ['not_null', 'unique']),
           ('supply_vs_price', 'market_year', ['not_null', 'unique']),
           ('supply_vs_price', 'total_mining_production_tonnes', ['not_null', 'accepted_range'])
)
SELECT model, column_name, check_name, count(failed.model) AS failures, failures = 0 AS passed
FROM (SELECT model, column_name, unnest(check_names) AS check_name FROM declared)
LEFT JOIN failed USING (model, column_name, check_name)
GROUP BY model, column_name, check_name
