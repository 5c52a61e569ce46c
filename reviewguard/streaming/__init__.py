"""Structured Streaming jobs and the change-log tables they maintain."""
