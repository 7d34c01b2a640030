SELECT summary.*, valuation_score
FROM {market_summary} summary LEFT JOIN {valuation_index} USING (source_id, month)
WHERE month BETWEEN '2019-03-15' AND '2025-09-01'
