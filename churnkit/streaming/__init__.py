"""Structured Streaming jobs over a feed of landed JSON lines."""
