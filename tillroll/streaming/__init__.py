"""Structured Streaming versions of ingest, dashboard views and scoring."""
