"""Ingest, store and analyse the view and purchase events of a web shop with Apache Spark."""

__version__ = "0.1.0"
