"""Streaming equivalents of the daily batch job. Late-arriving rows are never dropped."""
