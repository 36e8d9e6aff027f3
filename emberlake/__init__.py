"""Emberlake: a warehouse of fire-department incident reports, built and served with PySpark."""

__version__ = "0.1.0"
