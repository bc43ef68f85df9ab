"""Structured Streaming jobs: trip files and weather replies processed as they land."""
