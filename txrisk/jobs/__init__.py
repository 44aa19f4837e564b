"""Batch jobs that write tables, run records, models and decisions."""
