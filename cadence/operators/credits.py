"""Credits: one row per artist named on a track."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.lists import list_elements


def credits_by_name(tracks: DataFrame) -> DataFrame:
    """(name, artist) per element of ``artists`` for titled tracks; repeats kept.

    Null or malformed list text gives no credits, as does an empty list.
    """
    return tracks.where(F.col("name").isNotNull()).select(
        "name", F.explode(list_elements("artists")).alias("artist")
    )


def credit_positions(tracks: DataFrame) -> DataFrame:
    """(track_id, position, id_artist) per element of ``id_artists``, 1-based."""
    return tracks.select(
        F.col("id").alias("track_id"),
        F.posexplode(list_elements("id_artists")).alias("pos", "id_artist"),
    ).select("track_id", (F.col("pos") + 1).alias("position"), "id_artist")


def aligned_credits(tracks: DataFrame) -> DataFrame:
    """One row per position of the longer of the id and name lists.

    The two lists are zipped, never crossed: the shorter list contributes
    nulls past its end, and tracks with both lists null or empty give no rows.
    """
    zipped = F.arrays_zip(
        list_elements("id_artists").alias("id_artist"), list_elements("artists").alias("artist")
    )
    return tracks.select("id", F.posexplode(zipped).alias("pos", "c")).select(
        "id",
        (F.col("pos") + 1).alias("position"),
        F.col("c.id_artist").alias("id_artist"),
        F.col("c.artist").alias("artist"),
    )


def ordered_pairs_in_list(c) -> F.Column:
    """Every (x, y) of list positions with element x < element y, as structs.

    This is the within-row form of a self-join: a track's credits pair up
    without any shuffle, and repeats pair again, so ``[a, b, b]`` gives
    (a, b) twice.
    """
    return F.flatten(
        F.transform(
            c,
            lambda x: F.transform(
                F.filter(c, lambda y: x < y),
                lambda y: F.struct(x.alias("artist"), y.alias("artist2")),
            ),
        )
    )


def credits_from_array(tracks: DataFrame, col: str = "artists") -> DataFrame:
    """(name, artist) from an already parsed artist array, for titled tracks."""
    return tracks.where(F.col("name").isNotNull()).select(
        "name", F.explode(F.coalesce(F.col(col), F.array().cast("array<string>"))).alias("artist")
    )
