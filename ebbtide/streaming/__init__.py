"""Structured Streaming jobs over the hit and order streams."""
