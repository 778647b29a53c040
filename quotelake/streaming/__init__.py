"""Structured Streaming jobs over the price topic, and the tables they maintain."""
