SELECT table_name, 'non_negative' AS rule_name, source_id, day AS row_date,
       measure AS checked_value, 0::DOUBLE AS min_value, NULL::DOUBLE AS max_value
FROM {landed_values} JOIN feed_catalog USING (source_id)
WHERE measure < 0
  AND if(table_name = 'daily_quotes', feed_role = 'price', feed_role IN ('reserves', 'fx'))
UNION ALL
SELECT 'daily_quotes', 'within_day_range', source_id, quote_date, close_price, low_price, high_price
FROM daily_quotes
WHERE close_price < low_price OR close_price > high_price
