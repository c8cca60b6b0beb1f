"""Structured Streaming jobs over the access log read in arrival order."""
