WITH present AS (
    SELECT 'price_rate_correlation' AS model, count(*) AS row_count, count(COLUMNS(*))
    FROM {price_rate_correlation}
    UNION ALL BY NAME
    SELECT 'market_summary' AS model, count(*) AS row_count, count(COLUMNS(*))
    FROM {market_summary}
    UNION ALL BY NAME
    SELECT 'valuation_index' AS model, count(*) AS row_count, count(COLUMNS(*))
    FROM {valuation_index}
    UNION ALL BY NAME
    SELECT 'market_drivers' AS model, count(*) AS row_count, count(COLUMNS(*))
    FROM {market_drivers}
    UNION ALL BY NAME
    SELECT 'supply_vs_price' AS model, count(*) AS row_count, count(COLUMNS(*))
    FROM {supply_vs_price}
)
SELECT model, column_name, row_count, row_count - valued AS null_rows
FROM present UNPIVOT (valued FOR column_name IN (COLUMNS(* EXCLUDE (model, row_count))))
