"""Clean raw product records and report on dropped or repaired data."""
