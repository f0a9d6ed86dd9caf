"""Structured Streaming jobs over the review change feed."""
