"""Structured Streaming jobs that consume the live feed or a folder of incoming call files."""
