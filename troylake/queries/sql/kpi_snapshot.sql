WITH summary AS (
    SELECT source_id, arg_max(rolling_corr_12m, month) AS correlation,
           arg_max(total_gold_reserves_tonnes, month) AS tonnes
    FROM {market_summary}
    GROUP BY ALL
),
scores AS (
    SELECT source_id, arg_max(valuation_score, month) AS score FROM {valuation_index} GROUP BY ALL
)
SELECT source_id, price_date, latest_price, price_change_pct,
       coalesce(correlation, 0) AS latest_correlation, coalesce(score, 0) AS latest_score,
       coalesce(tonnes, 0) AS latest_reserves_tonnes
FROM feed_catalog
LEFT JOIN {stream_price_kpi} USING (source_id)
LEFT JOIN summary USING (source_id)
LEFT JOIN scores USING (source_id)
WHERE feed_role = 'price'
