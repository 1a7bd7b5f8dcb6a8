"""Data quality checks on API responses, load progress and stored tables."""
