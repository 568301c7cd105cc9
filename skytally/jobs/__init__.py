"""Jobs that load readings from endpoint responses into tables and maintain those tables."""
