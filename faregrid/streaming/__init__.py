"""Structured Streaming jobs over files as they arrive."""
