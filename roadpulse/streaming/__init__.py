"""Structured Streaming jobs: ingest, aggregation, live views and alerts."""
