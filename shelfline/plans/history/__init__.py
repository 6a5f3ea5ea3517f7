"""Product history derived from daily snapshots."""
