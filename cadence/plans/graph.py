"""Collaboration-graph jobs over artist ids that share tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.lists import list_elements
from cadence.operators import graph as g
from cadence.operators.collaboration import track_pair_counts
from cadence.plans.common import current_artists, current_tracks
from cadence.session import checkpointed


def collaboration_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both directions of every artist-id pair sharing a track, weighted by pair rows.

    The edge list is reused by every round, so it is checkpointed once: later
    rounds read it from the shared folder instead of re-deriving it.
    """
    pairs = track_pair_counts(current_tracks(spark, base_dir).select("id_artists"))
    return checkpointed(g.undirected(pairs))


def collab_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each linked artist id with its component (smallest member id) and its size."""
    comp = g.connected_components(collaboration_edges(spark, base_dir))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("artist_id"), F.col("component").alias("component_id"), "component_size"
    )


def collab_pagerank(spark: SparkSession, base_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of each linked artist id in the weighted collaboration graph."""
    ranks = g.pagerank(collaboration_edges(spark, base_dir), damping)
    return ranks.select(F.col("node").alias("artist_id"), F.col("rank").alias("pagerank"))


def collab_separation(spark: SparkSession, base_dir: str, seed_id: str | None = None) -> DataFrame:
    """Hops from ``seed_id`` to every artist id reachable through shared tracks.

    Without a seed, the smallest linked artist id is used.
    """
    edges = collaboration_edges(spark, base_dir)
    if seed_id is None:
        seed_id = edges.agg(F.min("src")).first()[0]
    if seed_id is None:
        return edges.sparkSession.createDataFrame([], "artist_id string, hops int")
    hops = g.hops_from(edges, seed_id)
    return hops.select(F.col("node").alias("artist_id"), F.col("hops").cast("int"))


def infer_missing_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """For artists listed with no genre, the genre most common among their partners.

    A genre scores one per distinct graph neighbour that is a current artist
    holding it; the best score wins, ties to the smallest genre text.
    """
    edges = collaboration_edges(spark, base_dir).select("src", "dst")
    artists = current_artists(spark, base_dir).select("id", "genres")
    targets = artists.where(F.col("genres") == "[]").select(F.col("id").alias("src"))
    held = artists.select(
        F.col("id").alias("dst"), F.explode(F.array_distinct(list_elements("genres"))).alias("genre")
    )
    scores = (
        edges.join(targets, "src", "left_semi")
        .join(held, "dst")
        .groupBy("src", "genre")
        .agg(F.count(F.lit(1)).alias("support"))
    )
    best = scores.groupBy("src").agg(
        F.min_by(F.struct("genre", "support"), F.struct(-F.col("support"), F.col("genre"))).alias("b")
    )
    return best.select(
        F.col("src").alias("artist_id"), F.col("b.genre").alias("genre"), F.col("b.support").alias("support")
    )


def collab_communities(spark: SparkSession, base_dir: str, rounds: int = 10) -> DataFrame:
    """Communities of densely collaborating artists, by weighted label propagation."""
    comm = g.label_propagation(collaboration_edges(spark, base_dir), rounds)
    sizes = comm.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    return comm.join(sizes, "community").select(
        F.col("node").alias("artist_id"), F.col("community").alias("community_id"), "community_size"
    )
