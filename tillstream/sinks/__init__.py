"""Sinks with atomic, idempotent commits."""
