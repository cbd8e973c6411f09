"""Structured Streaming jobs over the position topic."""
