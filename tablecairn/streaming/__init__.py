"""Structured Streaming jobs over the service logs."""
