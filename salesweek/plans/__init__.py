"""Whole jobs built from the operators: extracts, ingest, incremental upserts."""
