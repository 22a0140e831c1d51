"""Batch jobs that produce, load, write and merge events."""
