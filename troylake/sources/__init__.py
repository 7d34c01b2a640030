"""Data ingestion from landed tables, provider responses, spreadsheets and text."""
