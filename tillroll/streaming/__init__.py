"""Structured Streaming jobs over arriving landing lines."""
