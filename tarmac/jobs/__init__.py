"""Batch jobs that write tables, models and messages to caller-supplied locations."""
