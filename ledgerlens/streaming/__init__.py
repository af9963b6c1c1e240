"""Structured Streaming jobs: incremental invoice ingest, running monthly spend, stream dedup."""
