"""Structured Streaming jobs: incremental ingestion and continuously kept results."""
