"""Structured Streaming forms of the ingest, dedup, scoring, count and correction jobs."""
