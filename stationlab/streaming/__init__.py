"""Structured Streaming jobs over landing archives and station-file attempts."""
