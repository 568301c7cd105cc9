"""Data sources for readings: stored tables, topics and CSV files."""
