"""Structured Streaming jobs over arriving dump lines and lookup requests."""
