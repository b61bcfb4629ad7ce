"""Structured Streaming jobs over the grade change feed."""
