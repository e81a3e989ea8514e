"""Model jobs: sound clusters, popularity models and a genre classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.distance import all_present
from cadence.functions.lists import list_elements
from cadence.operators import models as m
from cadence.plans.common import current_artists, current_tracks
from cadence.schemas import FEATURES
from cadence.session import checkpointed

# Columns that explain popularity: the seven features plus loudness, tempo,
# the explicit flag and the mode.
POPULARITY_INPUTS = FEATURES + ("loudness", "tempo", "explicit", "mode")


def sound_clusters(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Current tracks with all seven features, grouped into ``k`` sound clusters."""
    pts = current_tracks(spark, base_dir).where(all_present(FEATURES)).select("id", *FEATURES)
    return m.kmeans_fixed_point(pts, FEATURES, k)


def _training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        current_tracks(spark, base_dir)
        .where(all_present(("popularity",) + POPULARITY_INPUTS))
        .select("id", "popularity", *POPULARITY_INPUTS)
    )


def popularity_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each training track's popularity fitted by least squares on eleven inputs."""
    fit = m.least_squares_fit(_training_rows(spark, base_dir), "popularity", POPULARITY_INPUTS)
    return fit.select("id", F.col("fitted").alias("predicted_popularity"))


def popularity_classifier(spark: SparkSession, base_dir: str, cutoff: int = 50) -> DataFrame:
    """Each training track's chance of popularity >= ``cutoff``, by logistic regression."""
    rows = _training_rows(spark, base_dir).withColumn(
        "is_popular", (F.col("popularity") >= cutoff).cast("double")
    )
    return m.logistic_fit(rows, "is_popular", POPULARITY_INPUTS)


def artist_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """(id, *FEATURES): each credited artist's mean sound over its credits."""
    credits = current_tracks(spark, base_dir).select(
        F.explode(list_elements("id_artists")).alias("id"), *FEATURES
    )
    return credits.groupBy("id").agg(*[F.avg(f).alias(f) for f in FEATURES]).where(all_present(FEATURES))


def genre_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """A predicted genre for each current artist listed without genres.

    Artists with genres train a multinomial logistic model from their mean
    sound to each of their genres (an artist with two genres gives two
    training rows); artists listed with ``[]`` and at least one credited
    track with all features get the most likely genre and its probability.
    """
    artists = current_artists(spark, base_dir).select("id", "genres")
    # both the training rows and the artists to score start from the profiles
    profiles = checkpointed(artist_profiles(spark, base_dir))
    train = (
        artists.select("id", F.explode(F.array_distinct(list_elements("genres"))).alias("label"))
        .join(profiles, "id")
    )
    targets = artists.where(F.col("genres") == "[]").select("id").join(profiles, "id")
    pred = m.multiclass_fit(train, targets, FEATURES)
    return pred.select(F.col("id").alias("artist_id"), F.col("label").alias("genre"), "probability")
