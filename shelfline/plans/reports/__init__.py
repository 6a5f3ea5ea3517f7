"""Summaries of the warehouse by category, brand and tag."""
