"""Structured Streaming jobs over arriving raw feeds."""
