"""Shelfline: ingest, clean, validate and load a daily product catalog on Spark."""

__version__ = "0.1.0"
