SELECT * FROM {macro_series_ingest}
