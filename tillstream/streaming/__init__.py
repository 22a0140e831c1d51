"""Structured Streaming jobs for ingestion and incrementally updated live tables."""
