"""Batch reports, each built as a DataFrame plan over the history tables or retained topics."""
