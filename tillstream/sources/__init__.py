"""Readers for landing folders, dataset tables, job logs and replayed history."""
