"""Track similarity: Euclidean distance over the seven audio features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.distance import euclidean, pair_distance
from cadence.schemas import FEATURES


def score_pairs(pairs: DataFrame, features=FEATURES, suffix: str = "2") -> DataFrame:
    """Adds ``distance`` between each row's two sides; null if ``id`` or a feature is null."""
    d = pair_distance(features, suffix)
    return pairs.withColumn("distance", F.when(F.col("id").isNotNull(), d))


def side_by_side(candidates: DataFrame, seed: DataFrame, seed_id: str) -> DataFrame:
    """Attach the seed's id and features, suffixed ``2``, to every candidate row.

    ``seed`` holds at most one row, the seed's current snapshot; its filter on
    the id reaches the Parquet scan, so fetching it reads only that track's
    row groups. Its seven values then become literals of the projection: no
    join, no shuffle of the candidates. An unknown seed gives no rows.
    """
    row = seed.select("id", *FEATURES).first()
    if row is None:
        return candidates.where(F.lit(False)).select(
            "*", F.lit(seed_id).cast("string").alias("_seed"), *[F.lit(None).cast("double").alias(f + "2") for f in FEATURES]
        )
    return candidates.select(
        "*",
        F.lit(seed_id).cast("string").alias("_seed"),
        *[F.lit(row[f]).cast("double").alias(f + "2") for f in FEATURES],
    )


def distance_to(seed_values: dict, features=FEATURES):
    """Distance from each row's features to fixed seed values (no join)."""
    return euclidean([F.col(f) for f in features], [F.lit(seed_values[f]) for f in features])
