"""Structured Streaming jobs: live monthly sessions and continuous file ingest."""
