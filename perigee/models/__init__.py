"""Statistics and models fitted to the stored tables."""
