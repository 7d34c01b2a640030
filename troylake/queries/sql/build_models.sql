WITH counts(model, row_count) AS (
    SELECT 'stage_prices', count(*) FROM {stage_prices}
    UNION ALL SELECT 'stage_real_rates', count(*) FROM {stage_real_rates}
    UNION ALL SELECT 'stage_reserves', count(*) FROM {stage_reserves}
    UNION ALL SELECT 'stage_fx', count(*) FROM {stage_fx}
    UNION ALL SELECT 'stage_etf_activity', count(*) FROM {stage_etf_activity}
    UNION ALL SELECT 'stage_dollar_index', count(*) FROM {stage_dollar_index}
    UNION ALL SELECT 'stage_yields', count(*) FROM {stage_yields}
    UNION ALL SELECT 'stage_equity_index', count(*) FROM {stage_equity_index}
    UNION ALL SELECT 'stage_supply_estimate', count(*) FROM {stage_supply_estimate}
    UNION ALL SELECT 'stage_demand_estimate', count(*) FROM {priced_quarters}
    UNION ALL SELECT 'price_rate_correlation', count(*) FROM {price_rate_correlation}
    UNION ALL SELECT 'market_summary', count(*) FROM {market_summary}
    UNION ALL SELECT 'valuation_index', count(*) FROM {valuation_index}
    UNION ALL SELECT 'market_drivers', count(*) FROM {market_drivers}
    UNION ALL SELECT 'supply_vs_price', count(*) FROM {supply_vs_price}
)
SELECT model, if(starts_with(model, 'stage_'), 'staging', 'mart') AS layer,
       if(starts_with(model, 'stage_'), 'view', 'table') AS "materialized", row_count
FROM counts
