"""Ingestion jobs that load and upsert source data into stored tables."""
