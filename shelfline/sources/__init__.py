"""Sources and sinks: the paginated API, the raw and clean zones, and the warehouse."""
