"""Structured Streaming jobs over lap-time drops."""
