"""End-to-end ingestion plans and the NDJSON sink."""
