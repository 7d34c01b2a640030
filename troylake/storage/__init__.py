"""Storage layer: Parquet tables, catalog namespaces and the audit log."""
