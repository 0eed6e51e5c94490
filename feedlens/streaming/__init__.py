"""Structured Streaming jobs: stream ingestion, resume and replay, landed-file
loading, and running aggregates over stream records."""
