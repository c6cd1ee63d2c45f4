"""Structured Streaming jobs: file-arrival ingest, notice manifest, first-seen names, triggered upsert."""
