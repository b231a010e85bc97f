"""Structured Streaming jobs that incrementally update tables as alerts and edits arrive."""
