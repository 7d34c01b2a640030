SELECT source_id, count(*) AS jobs, count(*) FILTER (status = 'FAILED') AS failed_jobs,
       failed_jobs = 0 AS healthy
FROM ingestion_log
GROUP BY ROLLUP (source_id)
