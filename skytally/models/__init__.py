"""Statistical models fitted to historical data."""
