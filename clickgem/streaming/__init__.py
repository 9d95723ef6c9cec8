"""Structured Streaming jobs: exactly-once landing loads and continuous normalisation."""
