SELECT source_id, target_table, last_updated, row_count, status, error_message,
       rank() OVER (ORDER BY last_updated DESC) AS history_rank
FROM ingestion_log
