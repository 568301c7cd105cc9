"""Weather and air-quality pipelines on Spark: ingestion, windowed means, loads and reports."""

__version__ = "0.1.0"
