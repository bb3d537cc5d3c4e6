"""Incremental forms of ingest, scoring and the monthly index on Structured Streaming."""
