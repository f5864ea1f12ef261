"""Restartable Structured Streaming jobs for Kafka and file sources."""
