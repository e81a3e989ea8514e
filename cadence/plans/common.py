"""Current snapshots of the catalog, shared by most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators.snapshots import latest
from cadence.sources import tables


def current_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per track id, its newest exported snapshot."""
    return latest(tables.raw_tracks(spark, base_dir))


def current_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per artist id, its newest exported snapshot."""
    return latest(tables.raw_artists(spark, base_dir))
