"""Structured Streaming jobs that keep stores and alert tables current."""
