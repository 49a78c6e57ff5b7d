"""Loads, updates and time travel queries for the versioned person table."""
