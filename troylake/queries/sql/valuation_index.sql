SELECT source_id, month, avg_gold_price_usd, 40 * a + 30 * b + 30 * c AS valuation_score
FROM {valuation_components}
