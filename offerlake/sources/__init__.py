"""Readers for the feed tables, the recorded page transport and the NDJSON landing zone."""
