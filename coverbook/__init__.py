"""Spark jobs that turn raw social-insurance feeds into clean master data and versioned tables."""

__version__ = "0.1.0"
