WITH drivers AS {market_drivers}
SELECT source_id, 'etf_activity' AS driver, market_month, total_etf_flow_usd_mn AS driver_value
FROM drivers WHERE market_month >= '2005-01-01'
UNION ALL
SELECT source_id, 'dollar_index', market_month, avg_dxy
FROM drivers WHERE market_month >= '1971-01-01'
