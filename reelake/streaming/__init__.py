"""Structured Streaming jobs: file ingest, fact append and running daily counts."""
