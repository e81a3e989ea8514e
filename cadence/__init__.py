"""cadence: Spark jobs for music-catalog analytics.

The library cleans raw track and artist exports into typed tables, profiles
them, scores track similarity, measures the collaboration network between
artists and ranks film performers by their well-rated roles. Every job is a
DataFrame plan of built-in Spark expressions; see README.md for the map.
"""

__all__ = ["schemas", "session"]
