"""Catalog summaries per artist, genre and release year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.functions.dates import release_year
from cadence.functions.lists import list_elements
from cadence.plans import sqltext as q
from cadence.plans.common import current_artists, current_tracks
from cadence.sources import tables


def artist_catalog_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current artist with its credit count and mean credited-track popularity."""
    per_artist = (
        current_tracks(spark, base_dir)
        .select(F.explode(list_elements("id_artists")).alias("id"), "popularity")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_tracks"), F.avg("popularity").alias("avg_track_popularity"))
    )
    artists = current_artists(spark, base_dir).select("id", "name", "followers", "popularity")
    return artists.join(per_artist, "id", "left").select(
        "id",
        "name",
        "followers",
        "popularity",
        F.coalesce("n_tracks", F.lit(0)).cast("bigint").alias("n_tracks"),
        "avg_track_popularity",
    )


def _genres(artists: DataFrame) -> DataFrame:
    return artists.select("id", F.explode(F.array_distinct(list_elements("genres"))).alias("genre"))


def genre_sound_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean danceability, energy and valence of the tracks credited to each genre's artists.

    Credits are reduced to per-artist sums and counts before meeting the
    genre table, so a prolific artist is one row in that join, and the means
    are rebuilt exactly from the sums.
    """
    feats = ("danceability", "energy", "valence")
    per_artist = (
        current_tracks(spark, base_dir)
        .select(F.explode(list_elements("id_artists")).alias("id"), *feats)
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(f).alias("s_" + f) for f in feats],
            *[F.count(f).alias("c_" + f) for f in feats],
        )
    )
    joined = per_artist.join(_genres(current_artists(spark, base_dir)), "id")
    return joined.groupBy("genre").agg(
        F.sum("n").cast("bigint").alias("n_credits"),
        *[(F.sum("s_" + f) / F.sum("c_" + f)).alias("avg_" + f) for f in feats],
    )


def release_year_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per release year: tracks, share explicit, and mean popularity and sound."""
    tracks = current_tracks(spark, base_dir).select(
        release_year("release_date").alias("year"), "explicit", "popularity", "danceability", "energy", "valence"
    )
    explicit_one = F.when(F.col("explicit").isNotNull(), (F.col("explicit") == 1).cast("double"))
    return (
        tracks.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_tracks"),
            F.avg(explicit_one).alias("explicit_share"),
            F.avg("popularity").alias("avg_popularity"),
            F.avg("danceability").alias("avg_danceability"),
            F.avg("energy").alias("avg_energy"),
            F.avg("valence").alias("avg_valence"),
        )
    )


def top_tracks_per_artist(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Each credited artist id's ``k`` most popular tracks, ties by track id.

    ``row_number() <= k`` keeps a partial top-k in each task before the
    shuffle, so a very prolific artist sends few rows to its final ranking.
    """
    credits = (
        current_tracks(spark, base_dir)
        .where(F.col("popularity").isNotNull())
        .select(
            F.col("id").alias("track_id"),
            "popularity",
            F.explode(F.array_distinct(list_elements("id_artists"))).alias("artist_id"),
        )
    )
    w = Window.partitionBy("artist_id").orderBy(F.desc("popularity"), "track_id")
    return (
        credits.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("artist_id", F.col("rank").cast("int"), "track_id", "popularity")
    )


def genre_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre: artists holding it, their mean popularity and total followers."""
    artists = current_artists(spark, base_dir).select("id", "genres", "popularity", "followers")
    exploded = artists.select(
        F.explode(F.array_distinct(list_elements("genres"))).alias("genre"), "popularity", "followers"
    )
    return exploded.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_artists"),
        F.avg("popularity").alias("avg_popularity"),
        F.sum("followers").alias("total_followers"),
    )


ARTIST_CATALOG_SUMMARY_SQL = f"""WITH {q.CURRENT_TRACKS}, {q.CURRENT_ARTISTS},
c AS (SELECT unnest({q.elements('id_artists')}) AS id, popularity FROM current_tracks),
p AS (SELECT id, count(*) AS n, avg(popularity) AS avg_pop FROM c GROUP BY id)
SELECT a.id, a.name, a.followers, a.popularity, coalesce(p.n, 0)::BIGINT AS n_tracks,
       p.avg_pop AS avg_track_popularity
FROM current_artists a LEFT JOIN p USING (id)"""

_GENRE_SETS_SQL = f"g AS (SELECT DISTINCT id, unnest({q.elements('genres')}) AS genre FROM current_artists)"

GENRE_SOUND_PROFILES_SQL = f"""WITH {q.CURRENT_TRACKS}, {q.CURRENT_ARTISTS}, {_GENRE_SETS_SQL},
c AS (SELECT unnest({q.elements('id_artists')}) AS id, danceability, energy, valence FROM current_tracks)
SELECT g.genre, count(*)::BIGINT AS n_credits, avg(danceability) AS avg_danceability,
       avg(energy) AS avg_energy, avg(valence) AS avg_valence
FROM c JOIN g USING (id) GROUP BY g.genre"""

RELEASE_YEAR_TRENDS_SQL = f"""WITH {q.CURRENT_TRACKS},
t AS (SELECT CASE WHEN regexp_full_match(left(release_date, 4), '[0-9]{{4}}') AND left(release_date, 4) <> '0000'
                  THEN left(release_date, 4)::INTEGER END AS year, * FROM current_tracks)
SELECT year, count(*)::BIGINT AS n_tracks,
       avg(CASE WHEN explicit IS NOT NULL THEN (explicit = 1)::INTEGER::DOUBLE END) AS explicit_share,
       avg(popularity) AS avg_popularity, avg(danceability) AS avg_danceability,
       avg(energy) AS avg_energy, avg(valence) AS avg_valence
FROM t WHERE year IS NOT NULL GROUP BY year"""

TOP_TRACKS_PER_ARTIST_SQL = f"""WITH {q.CURRENT_TRACKS},
c AS (SELECT DISTINCT id AS track_id, popularity, unnest({q.elements('id_artists')}) AS artist_id
      FROM current_tracks WHERE popularity IS NOT NULL)
SELECT artist_id, rank::INTEGER AS rank, track_id, popularity FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY popularity DESC, track_id) AS rank FROM c)
WHERE rank <= 3"""

GENRE_POPULARITY_SQL = f"""WITH {q.CURRENT_ARTISTS}, {_GENRE_SETS_SQL}
SELECT g.genre, count(*)::BIGINT AS n_artists, avg(a.popularity) AS avg_popularity,
       sum(a.followers) AS total_followers
FROM g JOIN current_artists a USING (id) GROUP BY g.genre"""


def _first_last(cols) -> list:
    """Aggregates taking each column's value at the oldest and newest export."""
    out = []
    for c in cols:
        out.append(F.min_by(c, "exported_at").alias(f"first_{c}"))
        out.append(F.max_by(c, "exported_at").alias(f"last_{c}"))
    return out


def artist_snapshot_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per artist id: distinct snapshots, export span, and followers and popularity then and now.

    Rows repeated in (id, exported_at) are copies, so they count once and
    agree on their values; min_by and max_by combine partially in each task.
    """
    raw = tables.raw_artists(spark, base_dir)
    return raw.groupBy(F.col("id").alias("artist_id")).agg(
        F.count_distinct("exported_at").alias("n_snapshots"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        *_first_last(["followers", "popularity"]),
    )


def track_popularity_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tracks exported more than once, with popularity at the first and last export and the change."""
    raw = tables.raw_tracks(spark, base_dir)
    per_track = raw.groupBy(F.col("id").alias("track_id")).agg(
        F.count_distinct("exported_at").alias("n_snapshots"), *_first_last(["popularity"])
    )
    return per_track.where(F.col("n_snapshots") >= 2).select(
        "track_id",
        "n_snapshots",
        "first_popularity",
        "last_popularity",
        (F.col("last_popularity") - F.col("first_popularity")).alias("popularity_change"),
    )


ARTIST_SNAPSHOT_HISTORY_SQL = """SELECT id AS artist_id, count(DISTINCT exported_at)::BIGINT AS n_snapshots,
  min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at,
  arg_min_null(followers, exported_at) AS first_followers, arg_max_null(followers, exported_at) AS last_followers,
  arg_min_null(popularity, exported_at) AS first_popularity, arg_max_null(popularity, exported_at) AS last_popularity
FROM raw_artists GROUP BY id"""

TRACK_POPULARITY_CHANGES_SQL = """SELECT id AS track_id, count(DISTINCT exported_at)::BIGINT AS n_snapshots,
  arg_min_null(popularity, exported_at) AS first_popularity, arg_max_null(popularity, exported_at) AS last_popularity,
  arg_max_null(popularity, exported_at) - arg_min_null(popularity, exported_at) AS popularity_change
FROM raw_tracks GROUP BY id HAVING count(DISTINCT exported_at) >= 2"""


def collab_share_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per release year: current tracks, how many credit two or more distinct artist ids, and their share.

    Also the mean number of credits per track (null or malformed lists count
    as none).
    Years follow ``release_year_trends``: the first four characters when they
    are digits and at least 1.
    """
    parsed = current_tracks(spark, base_dir).select(
        release_year("release_date").alias("year"),
        F.size(F.array_distinct(list_elements("id_artists"))).alias("n_distinct"),
        F.size(list_elements("id_artists")).alias("n_credits"),
    )
    return (
        parsed.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("n_tracks"),
            F.count_if(F.col("n_distinct") >= 2).alias("n_collab_tracks"),
            F.avg((F.col("n_distinct") >= 2).cast("double")).alias("collab_share"),
            F.avg("n_credits").alias("avg_credits"),
        )
    )


COLLAB_SHARE_BY_YEAR_SQL = f"""WITH {q.CURRENT_TRACKS},
t AS (SELECT CASE WHEN regexp_full_match(left(release_date, 4), '[0-9]{{4}}') AND left(release_date, 4) <> '0000'
                  THEN left(release_date, 4)::INTEGER END AS year,
             len(list_distinct({q.elements('id_artists')})) AS n_distinct,
             len({q.elements('id_artists')}) AS n_credits
      FROM current_tracks)
SELECT year, count(*)::BIGINT AS n_tracks, count(*) FILTER (WHERE n_distinct >= 2)::BIGINT AS n_collab_tracks,
       avg((n_distinct >= 2)::INTEGER::DOUBLE) AS collab_share, avg(n_credits) AS avg_credits
FROM t WHERE year IS NOT NULL GROUP BY year"""


def genre_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per release decade and genre: tracks, their share of the decade's tracks with genres, mean popularity.

    Tracks are first counted per decade and set of artists, since equal sets
    have equal genres: a prolific artist's solo tracks meet the genre table as
    one row per decade.
    """
    decade = (F.floor(release_year("release_date") / F.lit(10)) * 10).cast("int")
    tracks = current_tracks(spark, base_dir).select(
        decade.alias("decade"), F.array_sort(F.array_distinct(list_elements("id_artists"))).alias("ids"), "popularity"
    )
    lineups = (
        tracks.where(F.col("decade").isNotNull() & (F.size("ids") > 0))
        .groupBy("decade", "ids")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("popularity").alias("s"), F.count("popularity").alias("c"))
    )
    genres = current_artists(spark, base_dir).select("id", F.array_distinct(list_elements("genres")).alias("genres"))
    members = lineups.select("*", F.explode("ids").alias("id")).join(genres.where(F.size("genres") > 0), "id")
    known = members.groupBy("decade", "ids", "n", "s", "c").agg(
        F.array_distinct(F.flatten(F.collect_list("genres"))).alias("genres")
    )
    # The null beside a line-up's genres counts the decade's tracks that have any.
    each = known.select("decade", "n", "s", "c", F.explode(F.array_append("genres", F.lit(None).cast("string"))).alias("genre"))
    counts = each.groupBy("decade", "genre").agg(F.sum("n").alias("n_tracks"), F.sum("s").alias("s"), F.sum("c").alias("c"))
    total = F.max(F.when(F.col("genre").isNull(), F.col("n_tracks"))).over(Window.partitionBy("decade"))
    return (
        counts.withColumn("total", total)
        .where(F.col("genre").isNotNull())
        .select("decade", "genre", "n_tracks", (F.col("n_tracks") / F.col("total")).alias("share"), F.try_divide("s", "c").alias("avg_popularity"))
    )


GENRE_HISTORY_SQL = f"""WITH {q.CURRENT_TRACKS}, {q.CURRENT_ARTISTS},
t AS (SELECT id, popularity, (left(release_date, 4)::INTEGER // 10 * 10)::INTEGER AS decade, unnest({q.elements('id_artists')}) AS artist_id
  FROM current_tracks WHERE regexp_full_match(left(release_date, 4), '[0-9]{{4}}') AND left(release_date, 4) <> '0000'),
a AS (SELECT id AS artist_id, unnest({q.elements('genres')}) AS genre FROM current_artists),
g AS (SELECT DISTINCT t.id, decade, popularity, genre FROM t JOIN a USING (artist_id)),
d AS (SELECT decade, count(DISTINCT id) AS total FROM g GROUP BY decade)
SELECT decade, genre, count(*)::BIGINT AS n_tracks, count(*) / any_value(total) AS share, avg(popularity) AS avg_popularity
FROM g JOIN d USING (decade) GROUP BY decade, genre"""
