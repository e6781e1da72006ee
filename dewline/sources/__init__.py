"""Data sources: stored tables, message topics and CSV files."""
