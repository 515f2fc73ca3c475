"""Incremental ingest of landed archive lines with Structured Streaming."""
