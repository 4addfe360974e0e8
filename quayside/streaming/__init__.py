"""Structured Streaming loads with exactly-once semantics across restarts."""
