"""Structured Streaming jobs that ingest event and path files from input folders."""
