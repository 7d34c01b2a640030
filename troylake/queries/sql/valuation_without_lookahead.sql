WITH so_far AS (
    SELECT *, min(reserves) OVER w AS a_low, max(reserves) OVER w AS a_high,
           min(eur_per_usd) OVER w AS b_low, max(eur_per_usd) OVER w AS b_high
    FROM {valuation_inputs}
    WINDOW w AS (PARTITION BY source_id ORDER BY month)
)
SELECT source_id, month,
       CASE WHEN a_high - a_low > 1e-9 * greatest(abs(a_low), abs(a_high))
            THEN (reserves - a_low) / (a_high - a_low) ELSE 0.5 END AS norm_reserves,
       CASE WHEN eur_per_usd IS NOT NULL
             AND b_high - b_low > 1e-9 * greatest(abs(b_low), abs(b_high))
            THEN (eur_per_usd - b_low) / (b_high - b_low) ELSE 0.5 END AS norm_eur_strength,
       haven AS norm_safe_haven_status,
       40 * norm_reserves + 30 * norm_eur_strength + 30 * haven AS valuation_score
FROM so_far
