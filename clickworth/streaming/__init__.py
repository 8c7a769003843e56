"""Incremental profiles: Structured Streaming jobs and batch merges of daily deliveries."""
