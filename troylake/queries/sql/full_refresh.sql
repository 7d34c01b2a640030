WITH daily_quotes AS MATERIALIZED {quote_history_ingest},
     macro_observations AS MATERIALIZED {macro_series_ingest}
SELECT * FROM {staging_quality_report}
UNION ALL
SELECT * FROM {mart_quality_report}
