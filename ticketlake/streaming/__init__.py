"""Streaming jobs that incrementally update tables from file sources."""
