"""Structured Streaming jobs: the message ingest with keyed state for deduplication and velocity."""
