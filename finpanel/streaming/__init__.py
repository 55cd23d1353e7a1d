"""Structured Streaming ingestion and incremental maintenance of the stores."""
