WITH returns AS (FROM {monthly_returns} WHERE return_1m IS NOT NULL)
SELECT a.source_id AS source_a, b.source_id AS source_b, market_id,
       count(*)::INTEGER AS month_count,
       CASE WHEN max(a.return_1m) - min(a.return_1m) >= 1e-9
             AND max(b.return_1m) - min(b.return_1m) >= 1e-9
            THEN corr(a.return_1m, b.return_1m) END AS correlation
FROM returns a JOIN returns b USING (market_id, month)
WHERE a.source_id < b.source_id
GROUP BY a.source_id, b.source_id, market_id
HAVING count(*) >= 12
