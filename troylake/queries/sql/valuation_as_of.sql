WITH past AS (
    (
        WITH daily_quotes AS (FROM daily_quotes WHERE ingested_at < '2025-01-01'),
             macro_observations AS (FROM macro_observations WHERE ingested_at < '2025-01-01')
        SELECT DATE '2025-01-01' AS as_of, * FROM {valuation_index}
    ) UNION ALL (
        WITH daily_quotes AS (FROM daily_quotes WHERE ingested_at < '2025-07-01'),
             macro_observations AS (FROM macro_observations WHERE ingested_at < '2025-07-01')
        SELECT DATE '2025-07-01', * FROM {valuation_index}
    ) UNION ALL (
        WITH daily_quotes AS (FROM daily_quotes WHERE ingested_at < '2026-01-01'),
             macro_observations AS (FROM macro_observations WHERE ingested_at < '2026-01-01')
        SELECT DATE '2026-01-01', * FROM {valuation_index}
    )
)
SELECT as_of, source_id, month, past.valuation_score AS score_then,
       today.valuation_score AS score_now
FROM past LEFT JOIN {valuation_index} today USING (source_id, month)
QUALIFY month = max(month) OVER (PARTITION BY as_of, source_id)
