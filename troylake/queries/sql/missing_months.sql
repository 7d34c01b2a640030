WITH held AS (
    SELECT DISTINCT table_name, source_id, date_trunc('month', day)::DATE AS month
    FROM {landed_values}
    WHERE day IS NOT NULL AND measure IS NOT NULL
)
SELECT table_name, source_id, (h.month + INTERVAL 1 MONTH)::DATE AS from_month,
       (min(later.month) - INTERVAL 1 MONTH)::DATE AS to_month,
       (date_diff('month', h.month, min(later.month)) - 1)::INTEGER AS month_count
FROM held h JOIN held later USING (table_name, source_id)
WHERE later.month > h.month
GROUP BY table_name, source_id, h.month
HAVING month_count > 0
