"""Structured Streaming jobs over arriving census records and scoring requests."""
