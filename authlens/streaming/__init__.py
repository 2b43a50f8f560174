"""Structured Streaming jobs over the log and the collector feed."""
