"""Ingestion of API pages into the raw zone, with related audit and maintenance jobs."""
