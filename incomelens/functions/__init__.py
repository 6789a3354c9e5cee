"""Column expressions: cleaning of raw census text and numbers, and time helpers."""
