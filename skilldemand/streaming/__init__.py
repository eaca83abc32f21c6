"""Streaming ingestion of posting lines with Structured Streaming."""
