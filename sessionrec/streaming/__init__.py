"""Structured Streaming jobs: continuous ingestion and fresh popularity."""
