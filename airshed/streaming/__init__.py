"""Streaming variants of the report jobs (Structured Streaming, foreachBatch)."""
