"""Readers and writers for CSV deliveries, Parquet datasets and shared scratch directories."""
