"""Incremental ingestion of arriving deliveries with Structured Streaming."""
