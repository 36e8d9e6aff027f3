"""Readers and writers for external data sources: files, paginated feeds and databases."""
