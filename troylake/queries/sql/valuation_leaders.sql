WITH ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (
                  PARTITION BY month ORDER BY round(valuation_score, 6) DESC, source_id
              )::INTEGER AS score_rank
    FROM {valuation_index}
)
SELECT r.month, r.score_rank, r.source_id, r.valuation_score, earlier.score_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked earlier
    ON earlier.source_id = r.source_id AND earlier.month = r.month - INTERVAL 1 MONTH
WHERE r.score_rank <= 10
