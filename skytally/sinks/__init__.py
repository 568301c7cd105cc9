"""Idempotent sinks for Parquet directories and database tables."""
