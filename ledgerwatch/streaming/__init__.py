"""Structured Streaming jobs: streamed ingestion and the alert feed."""
