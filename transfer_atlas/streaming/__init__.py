"""Structured Streaming jobs that keep output tables up to date and resume after a restart."""
