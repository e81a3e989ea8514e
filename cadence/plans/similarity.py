"""Seed-track similarity and artist popularity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.distance import all_present
from cadence.functions.lists import list_elements
from cadence.operators.neighbours import nearest, others
from cadence.operators.similarity import score_pairs, side_by_side
from cadence.plans import sqltext as q
from cadence.plans.common import current_artists, current_tracks
from cadence.schemas import FEATURES
from cadence.session import checkpointed, run_dir, stored
from cadence.sources import tables
from cadence.sources.sinks import write_tsv

def _first_track_id(spark: SparkSession, base_dir: str) -> str | None:
    """Default seed: the smallest track id of the catalog, taken from the data."""
    row = tables.raw_tracks(spark, base_dir).agg(F.min("id")).first()
    return row[0] if row else None


def mean_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean popularity over current artists, each artist once."""
    return current_artists(spark, base_dir).agg(
        F.avg("popularity").cast("double").alias("avg_popularity")
    )


def _qualifying(artists: DataFrame, side: str, threshold: float | None) -> DataFrame:
    if side not in ("below", "above"):
        raise ValueError("side is 'below' or 'above'")
    if threshold is None:
        cut = artists.agg(F.avg("popularity")).scalar()
    else:
        cut = F.lit(float(threshold))
    cond = F.col("popularity") < cut if side == "below" else F.col("popularity") > cut
    return artists.where(cond)


def artists_vs_mean(
    spark: SparkSession, base_dir: str, side: str = "below", threshold: float | None = None
) -> DataFrame:
    """Current artists strictly below (or above) the mean popularity, or a given cut-off.

    The mean is a scalar subquery over the same current artists, so the plan
    computes it from the data in the same job.
    """
    artists = current_artists(spark, base_dir).select("id", "name", "popularity")
    return _qualifying(artists, side, threshold).select(
        F.col("id").alias("artist_id"), F.col("name").alias("artist_name")
    )


def candidates(
    spark: SparkSession,
    base_dir: str,
    seed_id: str,
    side: str = "below",
    explicit: int | None = None,
) -> DataFrame:
    """Credits of qualifying artists side by side with the seed track.

    The artists are stored first, so that the join can split a prolific artist's credits.
    """
    tracks = current_tracks(spark, base_dir)
    artists = current_artists(spark, base_dir).select("id", "name", "popularity")
    chosen = _qualifying(artists, side, None).select(
        F.col("id").alias("artist_id"), F.col("name").alias("artist_name")
    )
    pool = tracks if explicit is None else tracks.where(F.col("explicit") == F.lit(int(explicit)))
    credits = pool.select(
        F.col("name").alias("song_name"),
        *FEATURES,
        F.explode(list_elements("id_artists")).alias("artist_id"),
    )
    seed = tracks.where(F.col("id") == F.lit(seed_id)).select("id", *FEATURES)
    joined = side_by_side(credits.join(stored(chosen, "qualifying_artists"), "artist_id"), seed, seed_id)
    return joined.select(
        "song_name",
        "artist_name",
        *FEATURES,
        F.col("_seed").alias("id"),
        *[f + "2" for f in FEATURES],
    )


def seed_candidates(
    spark: SparkSession,
    base_dir: str,
    seed_id: str | None = None,
    side: str = "below",
    explicit: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Candidate credits paired with the seed, stored as a headerless TSV folder."""
    seed_id = seed_id or _first_track_id(spark, base_dir)
    out = out_dir or run_dir(spark, "seed_candidates")
    df = candidates(spark, base_dir, seed_id, side, explicit)
    schema = ", ".join(
        ["song_name string", "artist_name string"]
        + [f"{f} double" for f in FEATURES]
        + ["id string"]
        + [f"{f}2 double" for f in FEATURES]
    )
    return write_tsv(df, out, schema)


def similar_tracks(
    spark: SparkSession,
    base_dir: str,
    seed_id: str | None = None,
    side: str = "below",
    explicit: int | None = None,
    k: int | None = None,
) -> DataFrame:
    """Candidates ranked by distance to the seed, closest first, nulls last."""
    seed_id = seed_id or _first_track_id(spark, base_dir)
    scored = score_pairs(candidates(spark, base_dir, seed_id, side, explicit), FEATURES)
    out = scored.select("song_name", "artist_name", "id", "distance").orderBy(
        F.asc_nulls_last("distance"), "song_name", "artist_name"
    )
    return out.limit(k) if k is not None else out


def score_track_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every track-pair row with the distance between its two sides."""
    return score_pairs(tables.track_pairs(spark, base_dir))


def artist_sound_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per credited artist id: credits and mean of each feature over them."""
    credits = current_tracks(spark, base_dir).select(
        F.explode(list_elements("id_artists")).alias("artist_id"), *FEATURES
    )
    return credits.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_tracks"), *[F.avg(f).alias("avg_" + f) for f in FEATURES]
    )


def genre_artist_profiles(spark: SparkSession, base_dir: str, genre: str | None = None) -> DataFrame:
    """Mean sound of each artist of ``genre``, over the tracks crediting it.

    The means are taken per artist first, so a prolific one meets the genre's artists as one row.

    Without a genre the most widespread one among current artists is used
    (ties by genre text), so the job always has a populated genre to report.
    """
    artists = current_artists(spark, base_dir).select("id", list_elements("genres").alias("g"))
    if genre is None:
        row = (
            artists.select(F.explode(F.array_distinct("g")).alias("genre"))
            .groupBy("genre")
            .count()
            .orderBy(F.desc("count"), "genre")
            .first()
        )
        if row is None:
            genre = ""
        else:
            genre = row["genre"]
    chosen = artists.where(F.array_contains("g", F.lit(genre))).select("id")
    credits = current_tracks(spark, base_dir).select(
        F.explode(list_elements("id_artists")).alias("id"),
        "danceability",
        "energy",
        "instrumentalness",
        "liveness",
    )
    means = credits.groupBy("id").agg(
        *[F.avg(c).alias("avg_" + c) for c in ("danceability", "energy", "instrumentalness", "liveness")]
    )
    return means.join(chosen, "id")


_FEAT = ", ".join(FEATURES)
_FEAT2 = ", ".join(f"s.{f} AS {f}2" for f in FEATURES)
_DIST = " + ".join(f"({f} - {f}2) * ({f} - {f}2)" for f in FEATURES)

MEAN_POPULARITY_SQL = f"""WITH {q.CURRENT_ARTISTS}
SELECT avg(popularity)::DOUBLE AS avg_popularity FROM current_artists"""

ARTISTS_VS_MEAN_SQL = f"""WITH {q.CURRENT_ARTISTS}
SELECT id AS artist_id, name AS artist_name FROM current_artists
WHERE popularity < (SELECT avg(popularity) FROM current_artists)"""


DEFAULT_SEED_SQL = "(SELECT min(id) FROM raw_tracks)"

DEFAULT_GENRE_SQL = f"""(SELECT genre FROM (
  SELECT DISTINCT id, unnest({q.elements('genres')}) AS genre FROM current_artists)
  GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1)"""


def seed_candidates_sql(seed_id: str = DEFAULT_SEED_SQL) -> str:
    return f"""WITH {q.CURRENT_TRACKS}, {q.CURRENT_ARTISTS},
chosen AS (SELECT id, name FROM current_artists
           WHERE popularity < (SELECT avg(popularity) FROM current_artists)),
credits AS (SELECT name AS song_name, {_FEAT}, unnest({q.elements('id_artists')}) AS artist_id
            FROM current_tracks),
s AS (SELECT * FROM current_tracks WHERE id = {seed_id})
SELECT c.song_name, a.name AS artist_name, {", ".join("c." + f for f in FEATURES)},
       s.id AS id, {_FEAT2}
FROM credits c JOIN chosen a ON a.id = c.artist_id, s"""


def similar_tracks_sql(seed_id: str = DEFAULT_SEED_SQL) -> str:
    return f"""WITH c AS ({seed_candidates_sql(seed_id)})
SELECT song_name, artist_name, id, sqrt({_DIST}) AS distance FROM c
ORDER BY distance ASC NULLS LAST, song_name, artist_name"""


SCORE_TRACK_PAIRS_SQL = f"""SELECT *, CASE WHEN id IS NOT NULL THEN sqrt({_DIST}) END AS distance
FROM track_pairs"""

ARTIST_SOUND_PROFILES_SQL = f"""WITH {q.CURRENT_TRACKS},
c AS (SELECT unnest({q.elements('id_artists')}) AS artist_id, {_FEAT} FROM current_tracks)
SELECT artist_id, count(*)::BIGINT AS n_tracks,
       {", ".join(f"avg({f}) AS avg_{f}" for f in FEATURES)}
FROM c GROUP BY artist_id"""


def genre_artist_profiles_sql(genre: str = DEFAULT_GENRE_SQL) -> str:
    return f"""WITH {q.CURRENT_TRACKS}, {q.CURRENT_ARTISTS},
chosen AS (SELECT id FROM current_artists WHERE list_contains({q.elements('genres')}, {genre})),
c AS (SELECT unnest({q.elements('id_artists')}) AS id, danceability, energy, instrumentalness, liveness
      FROM current_tracks)
SELECT c.id, avg(danceability) AS avg_danceability, avg(energy) AS avg_energy,
       avg(instrumentalness) AS avg_instrumentalness, avg(liveness) AS avg_liveness
FROM c JOIN chosen USING (id) GROUP BY c.id"""


SEED_CANDIDATES_SQL = seed_candidates_sql()
SIMILAR_TRACKS_SQL = similar_tracks_sql()
GENRE_ARTIST_PROFILES_SQL = genre_artist_profiles_sql()


def nearest_tracks_for_seeds(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each seed named in the pair table, its ``k`` nearest current tracks (exact)."""
    at = F.array(*(F.col(f).cast("double") for f in FEATURES)).alias("at")
    tracks = checkpointed(current_tracks(spark, base_dir).where(all_present(FEATURES)).select(F.lit(0).alias("group"), "id", at))
    named = tables.track_pairs(spark, base_dir).select(F.col("id2").alias("id")).where("id is not null").distinct()
    seeds = tracks.join(named, "id", "left_semi").select(F.col("id").alias("query"), "group", "at")
    found = nearest(seeds, tracks, k + 1, len(FEATURES))
    ranked = found.select("query", F.posexplode(others(F.col("near"), F.col("query"), k)).alias("place", "track"))
    return ranked.select(F.col("query").alias("seed_id"), (F.col("place") + 1).alias("rank"), F.col("track.id").alias("track_id"), "track.distance")


NEAREST_TRACKS_FOR_SEEDS_SQL = f"""WITH {q.CURRENT_TRACKS},
c AS (SELECT * FROM current_tracks WHERE {" AND ".join(f"{f} IS NOT NULL" for f in FEATURES)}),
s AS (SELECT * FROM c WHERE id IN (SELECT id2 FROM track_pairs WHERE id2 IS NOT NULL)),
d AS (SELECT s.id AS seed_id, c.id AS track_id,
             sqrt({" + ".join(f"(c.{f} - s.{f}) * (c.{f} - s.{f})" for f in FEATURES)}) AS distance
      FROM s JOIN c ON c.id <> s.id)
SELECT seed_id, rank::INTEGER AS rank, track_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY seed_id ORDER BY distance, track_id) AS rank FROM d)
WHERE rank <= 10"""


#: The features that describe an artist's sound.
SOUND = ("danceability", "energy", "instrumentalness", "liveness")


def related_artists(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For each artist, the ``k`` artists of a shared genre whose mean sound is nearest (exact).

    Neighbours are found per genre and then brought together. Artists of one
    genre with the very same sound are looked up once.
    """
    credits = current_tracks(spark, base_dir).select(F.explode(list_elements("id_artists")).alias("id"), *SOUND)
    means = credits.groupBy("id").agg(*(F.avg(f).alias(f) for f in SOUND)).where(all_present(SOUND))
    genres = current_artists(spark, base_dir).select("id", F.explode(F.array_distinct(list_elements("genres"))).alias("group"))
    artists = checkpointed(genres.join(means, "id").select("group", "id", F.array(*SOUND).alias("at")))
    sounds = checkpointed(artists.select("group", "at").distinct().withColumn("query", F.monotonically_increasing_id()))
    found = sounds.select("group", "at", "query").join(nearest(sounds, artists, k + 1, len(SOUND), decimals=9), "query")
    each = artists.join(found, ["group", "at"]).select("id", F.explode(others(F.col("near"), F.col("id"), k)).alias("n"))
    best = each.groupBy("id").agg(F.slice(F.array_sort(F.collect_set("n")), 1, k).alias("near"))
    ranked = best.select("id", F.posexplode("near").alias("place", "n"))
    return ranked.select(F.col("id").alias("artist_id"), (F.col("place") + 1).alias("rank"), F.col("n.id").alias("related_id"), "n.distance")


RELATED_ARTISTS_SQL = f"""WITH {q.CURRENT_TRACKS}, {q.CURRENT_ARTISTS},
credits AS (SELECT unnest({q.elements('id_artists')}) AS id, {", ".join(SOUND)} FROM current_tracks),
sound AS (SELECT id, {", ".join(f"avg({f}) AS {f}" for f in SOUND)} FROM credits GROUP BY id
          HAVING {" AND ".join(f"avg({f}) IS NOT NULL" for f in SOUND)}),
a AS (SELECT sound.*, {q.elements('genres')} AS g FROM sound JOIN current_artists USING (id)),
d AS (SELECT a.id AS artist_id, b.id AS related_id,
             round(sqrt({" + ".join(f"(a.{f} - b.{f}) * (a.{f} - b.{f})" for f in SOUND)}), 9) AS distance
      FROM a JOIN a b ON a.id <> b.id AND list_has_any(a.g, b.g))
SELECT artist_id, rank::INTEGER AS rank, related_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY distance, related_id) AS rank FROM d)
WHERE rank <= 10"""
