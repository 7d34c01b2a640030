WITH first_build AS (
    WITH daily_quotes AS (FROM daily_quotes WHERE ingested_at < '2026-03-01'),
         macro_observations AS (FROM macro_observations WHERE ingested_at < '2026-03-01')
    SELECT source_id, month, valuation_score AS previous_score FROM {valuation_index}
)
SELECT * FROM {valuation_index} LEFT JOIN first_build USING (source_id, month)
