"""Models trained on the incident table."""
