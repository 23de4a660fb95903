"""Data quality checks for incoming data and stored tables."""
