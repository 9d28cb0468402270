"""Structured Streaming jobs that process log files as they arrive."""
