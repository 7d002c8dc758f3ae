"""Structured Streaming jobs over the shop's message topic."""
