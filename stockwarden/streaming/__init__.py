"""Structured Streaming jobs over the files that land in the raw zone."""
