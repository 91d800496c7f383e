"""Structured Streaming services that update tables from the live feed."""
