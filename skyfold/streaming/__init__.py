"""Structured Streaming jobs over delivered score and search-log files."""
