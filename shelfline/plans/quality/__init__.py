"""Data quality checks for warehouse loads, and profiling to detect issues the checks miss."""
