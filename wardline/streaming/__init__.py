"""Continuous ingestion of arriving landed files with Structured Streaming."""
