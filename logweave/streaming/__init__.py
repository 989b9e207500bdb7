"""Structured Streaming jobs with exactly-once partial aggregates."""
