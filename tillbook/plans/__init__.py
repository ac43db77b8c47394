"""Batch ETL jobs: the daily run, ingestion and table maintenance."""
