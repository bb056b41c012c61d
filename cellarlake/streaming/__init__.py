"""Structured Streaming jobs over arriving feed files."""
