"""Structured Streaming jobs that keep landing and status tables current."""
