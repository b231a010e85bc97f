"""Batch jobs that write tables: loads, backfills, restatements and merges."""
