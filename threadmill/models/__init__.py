"""Models trained on the loaded forum data."""
