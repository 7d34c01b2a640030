WITH staged(model, series, time_column, day, measure_column, measure) AS (
    SELECT 'stage_prices', source_id, 'price_date', price_date, 'price_usd_per_oz', price_usd_per_oz
    FROM {stage_prices}
    UNION ALL SELECT 'stage_real_rates', source_id, 'observation_date', observation_date, NULL, NULL
    FROM {stage_real_rates}
    UNION ALL SELECT 'stage_reserves', source_id, 'observation_date', observation_date,
                     'gold_reserves_tonnes', gold_reserves_tonnes
    FROM {stage_reserves}
    UNION ALL SELECT 'stage_fx', source_id, 'observation_date', observation_date,
                     'usd_per_eur', usd_per_eur
    FROM {stage_fx}
    UNION ALL SELECT 'stage_etf_activity', ticker, 'flow_date', flow_date, NULL, NULL
    FROM {stage_etf_activity}
    UNION ALL SELECT 'stage_dollar_index', source_id, 'market_date', market_date, NULL, NULL
    FROM {stage_dollar_index}
    UNION ALL SELECT 'stage_yields', source_id, 'market_date', market_date, NULL, NULL
    FROM {stage_yields}
    UNION ALL SELECT 'stage_equity_index', source_id, 'market_date', market_date, NULL, NULL
    FROM {stage_equity_index}
    UNION ALL SELECT 'stage_supply_estimate', NULL, 'production_year',
                     make_date(production_year, 1, 1), NULL, NULL
    FROM {stage_supply_estimate}
    UNION ALL SELECT 'stage_demand_estimate', source_id, 'quarter_date', quarter_date, NULL, NULL
    FROM {priced_quarters}
),
failed(model, column_name, check_name) AS (
    SELECT model, time_column, 'not_null' FROM staged WHERE day IS NULL
    UNION ALL SELECT model, measure_column, 'accepted_range' FROM staged WHERE measure < 0
    UNION ALL SELECT model, time_column, 'unique' FROM staged WHERE day IS NOT NULL
              GROUP BY model, time_column, series, day HAVING count(*) > 1
),
declared(model, column_name, check_names) AS (
    VALUES ('stage_prices', 'price_date', ['not_null', 'unique']),
           ('stage_prices', 'price_usd_per_oz', ['accepted_range']),
           ('stage_real_rates', 'observation_date', ['not_null', 'unique']),
           ('stage_reserves', 'observation_date', ['not_null']),
           ('stage_reserves', 'gold_reserves_tonnes', ['accepted_range']),
           ('stage_fx', 'observation_date', ['not_null']),
           ('stage_fx', 'usd_per_eur', ['accepted_range']),
           ('stage_etf_activity', 'flow_date', ['not_null']),
           ('stage_dollar_index', 'market_date', ['not_null', 'unique']),
           ('stage_yields', 'market_date', ['not_null', 'unique']),
           ('stage_equity_index', 'market_date', ['not_null', 'unique']),
           ('stage_supply_estimate', 'production_year', ['not_null']),
           ('stage_demand_estimate', 'quarter_date', ['not_null'])
)
SELECT model, column_name, check_name, count(failed.model) AS failures, failures = 0 AS passed
FROM (SELECT model, column_name, unnest(check_names) AS check_name FROM declared)
LEFT JOIN failed USING (model, column_name, check_name)
GROUP BY model, column_name, check_name
