"""Structured Streaming jobs over the usage topic."""
