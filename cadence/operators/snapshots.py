"""Snapshot tables: the newest export per key, and removal of repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest(df: DataFrame, key: str = "id", order: str = "exported_at") -> DataFrame:
    """Per ``key``, the row with the greatest ``order``.

    Rows equal in key and order are copies, so any one of them is the answer.
    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most one row per key, and column pruning
    reaches through the window to the scan.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def distinct_rows(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows equal in ``keys`` (all columns by default) collapse to one."""
    return df.dropDuplicates(keys) if keys else df.dropDuplicates()
