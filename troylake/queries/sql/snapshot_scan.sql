SELECT table_name, source_id, count(*) AS row_count, count(measure) AS valued_rows,
       min(day) AS first_date, max(day) AS last_date
FROM {landed_values}
GROUP BY ALL
