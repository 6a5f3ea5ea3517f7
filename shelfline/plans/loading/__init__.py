"""Loads from the clean zone into the warehouse, and end-to-end pipeline jobs."""
