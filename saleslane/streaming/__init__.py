"""Structured Streaming jobs over the sales topic."""
