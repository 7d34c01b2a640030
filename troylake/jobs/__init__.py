"""Jobs that write to a warehouse: ingestion, model builds and refreshes."""
