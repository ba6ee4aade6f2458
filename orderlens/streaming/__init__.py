"""Structured Streaming jobs over landing folders of order-log files and the status feed."""
