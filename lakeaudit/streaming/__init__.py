"""Structured Streaming jobs: raw CSV ingestion and always-current quality state."""
