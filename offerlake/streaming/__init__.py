"""Structured Streaming versions of the ingestion and its reports."""
