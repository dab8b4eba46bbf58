"""Structured Streaming jobs that can be stopped and resumed. See `job` for their structure."""
