"""Structured Streaming jobs over arriving sales files and forecast requests."""
