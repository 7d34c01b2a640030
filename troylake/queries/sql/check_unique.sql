SELECT table_name, source_id, day AS repeated_date, count(*) AS copies,
       count(DISTINCT measure) AS distinct_values
FROM {landed_values}
WHERE day IS NOT NULL
GROUP BY table_name, source_id, day
HAVING count(*) > 1
