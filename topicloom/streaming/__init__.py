"""Structured Streaming jobs over a feed of article changes."""
