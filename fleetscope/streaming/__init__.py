"""Structured Streaming jobs over flight reports and event-log lines."""
