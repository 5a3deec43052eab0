"""Structured Streaming upkeep of the current-report table and the daily panel."""
