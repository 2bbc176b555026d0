"""Structured Streaming jobs that keep results current as cards arrive."""
