"""Structured Streaming jobs over the log topic."""
