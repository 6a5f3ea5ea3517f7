"""Individual steps of the daily job, each run in isolation on a full table to show its effect."""
