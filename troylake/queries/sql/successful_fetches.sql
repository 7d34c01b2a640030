SELECT kind, source_id, last_updated AS fetched_at, attempts AS attempt,
       last_updated = max(last_updated) OVER (PARTITION BY kind, source_id) AS is_latest
FROM {resilient_ingest}
WHERE status = 'SUCCESS'
