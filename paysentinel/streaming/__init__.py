"""Structured Streaming jobs over arriving payments and feed files."""
