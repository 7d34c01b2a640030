SELECT coalesce(c.provider, 'unknown') AS provider, last_updated::DATE AS run_date,
       count(*) AS jobs,
       count(*) FILTER (status = 'FAILED') AS failed_jobs, sum(row_count)::BIGINT AS rows_landed,
       4 * failed_jobs > jobs AS alert
FROM ingestion_log LEFT JOIN feed_catalog c USING (source_id)
GROUP BY 1, 2
