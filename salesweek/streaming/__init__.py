"""Structured Streaming versions of ingest, weekly totals and documents."""
