"""Structured Streaming jobs that tail logs and consume line and message feeds."""
