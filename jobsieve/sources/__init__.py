"""Data sources and storage: the search API, raw files and data lake tables."""
