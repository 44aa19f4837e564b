"""Structured Streaming jobs over Parquet file sources.

Transactions and reports can arrive days late and must still be processed, which rules out watermarks. To avoid
unbounded state, jobs look up IDs in their own date-partitioned tables instead of the state store.
Each job stores its checkpoint next to its tables and resumes from it after a restart.
"""
