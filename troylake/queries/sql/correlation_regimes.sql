WITH labelled AS (
    SELECT *, if(round(rolling_corr_12m, 6) <= -0.5, 'safe_haven', 'decoupled') AS regime
    FROM {price_rate_correlation}
),
marked AS (
    SELECT *, (lag(regime) OVER w = regime AND lag(month) OVER w = month - INTERVAL 1 MONTH)
              IS NOT TRUE AS starts_spell
    FROM labelled
    WINDOW w AS (PARTITION BY source_id ORDER BY month)
),
spells AS (
    SELECT *, max(month) FILTER (starts_spell) OVER (PARTITION BY source_id ORDER BY month)
              AS start_month
    FROM marked
)
SELECT source_id, start_month, max(month) AS end_month, regime, count(*)::INTEGER AS month_count,
       avg(rolling_corr_12m) AS avg_correlation
FROM spells
GROUP BY ALL
