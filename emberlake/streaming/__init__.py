"""Structured Streaming jobs over the landed change feed."""
