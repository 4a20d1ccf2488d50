"""Structured Streaming jobs over the readings feed."""
