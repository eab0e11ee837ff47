"""Structured Streaming ingestion of landed export files."""
