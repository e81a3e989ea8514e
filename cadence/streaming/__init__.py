"""Structured Streaming jobs over arriving track and artist snapshots."""
