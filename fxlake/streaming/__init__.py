"""Structured Streaming jobs: landings and processed files loaded as they arrive."""
