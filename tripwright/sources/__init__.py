"""Readers for landed inputs and writers for stored tables."""
