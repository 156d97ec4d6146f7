"""Continuous loads of the activity log with Structured Streaming."""
