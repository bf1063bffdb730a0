"""Structured Streaming forms of change detection, alerting, volumes and the refresh."""
