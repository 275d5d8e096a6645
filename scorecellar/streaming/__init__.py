"""Structured Streaming jobs that incrementally update the studies' tables."""
