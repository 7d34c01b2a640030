SELECT source_id, month, avg_gold_price_usd,
       CASE WHEN max(reserves) OVER w - min(reserves) OVER w > 1e-9 * max(abs(reserves)) OVER w
            THEN (reserves - min(reserves) OVER w) / (max(reserves) OVER w - min(reserves) OVER w)
            ELSE 0.5 END AS a,
       CASE WHEN eur_per_usd IS NOT NULL AND max(eur_per_usd) OVER w - min(eur_per_usd) OVER w
                     > 1e-9 * max(abs(eur_per_usd)) OVER w
            THEN (eur_per_usd - min(eur_per_usd) OVER w)
                 / (max(eur_per_usd) OVER w - min(eur_per_usd) OVER w)
            ELSE 0.5 END AS b,
       haven AS c
FROM {valuation_inputs}
WINDOW w AS (PARTITION BY source_id)
