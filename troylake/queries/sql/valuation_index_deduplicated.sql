WITH current_scores AS (
    WITH daily_quotes AS {daily_closes},
         macro_observations AS (FROM {observation_vintages} WHERE valid_to IS NULL)
    FROM {valuation_index}
)
SELECT current_scores.*, raw.valuation_score AS raw_score
FROM current_scores LEFT JOIN {valuation_index} raw USING (source_id, month)
