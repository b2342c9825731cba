"""Structured Streaming jobs. All are restart-safe and independent of arrival order."""
