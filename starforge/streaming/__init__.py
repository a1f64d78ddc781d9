"""Structured Streaming jobs: continuous page ingestion and warehouse refresh."""
