"""Ingestion, validation and repair of the CSV files that offices deliver."""
