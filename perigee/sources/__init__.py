"""Data sources and sinks: the API, landed responses, extracts and stored tables."""
