"""Structured Streaming jobs for the live event feed and incoming text logs."""
