"""Input sources: Parquet tables, text lines, CSV files, message topics and the catalog."""
