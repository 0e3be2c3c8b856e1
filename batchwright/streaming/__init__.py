"""Structured Streaming jobs over landing files that arrive over time."""
