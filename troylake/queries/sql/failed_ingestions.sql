SELECT source_id, target_table, last_updated, row_count, status, error_message
FROM ingestion_log
WHERE status = 'FAILED'
