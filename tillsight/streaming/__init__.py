"""Structured Streaming jobs over the line feed."""
