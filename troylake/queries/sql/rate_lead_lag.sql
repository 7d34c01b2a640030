WITH returns AS {monthly_returns},
pairs AS (
    SELECT source_id, date_diff('month', rates.month, prices.month)::INTEGER AS lag_months,
           prices.return_1m AS x, rates.rate_change AS y
    FROM returns prices JOIN returns rates USING (source_id)
    WHERE lag_months BETWEEN -6 AND 6 AND x IS NOT NULL AND y IS NOT NULL
)
SELECT source_id, lag_months, count(*)::INTEGER AS pair_count,
       if(max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9, corr(x, y), NULL) AS correlation
FROM pairs
GROUP BY source_id, lag_months
HAVING count(*) >= 12
