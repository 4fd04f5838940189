"""Ingestion of readings: validation, storage, routing and export."""
