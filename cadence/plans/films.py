"""Film performers: rankings by well-rated roles and filmography summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import run_dir
from cadence.sources import tables
from cadence.sources.sinks import write_tsv

TITLE_KEY = ["title", "year", "num"]
MOVIE = "THEATRICAL_MOVIE"


def good_title_counts(ratings: DataFrame, min_score: float, min_votes: int) -> DataFrame:
    """(title, year, num, n_good): well-rated theatrical-movie rating rows per title key.

    Counting rating rows per key before the join means a role meets one row
    per key, and a key rated twice still counts twice.
    """
    good = ratings.where(
        (F.col("type") == MOVIE) & (F.col("score") >= min_score) & (F.col("votes") >= min_votes)
    )
    return good.groupBy(*TITLE_KEY).agg(F.count(F.lit(1)).alias("n_good"))


def star_ranking(roles: DataFrame, ratings: DataFrame, gender: str, min_score: float, min_votes: int) -> DataFrame:
    """(star, count): roles of one gender in well-rated theatrical movies, most first.

    Roles are counted per (star, title key) first; every star with a matching
    role stays in the ranking, with 0 when none of its roles is well rated.
    """
    mine = roles.where((F.col("type") == MOVIE) & (F.col("gender") == gender))
    per_key = mine.groupBy("star", *TITLE_KEY).agg(F.count(F.lit(1)).alias("k"))
    joined = per_key.join(good_title_counts(ratings, min_score, min_votes), TITLE_KEY, "left")
    return (
        joined.groupBy("star")
        .agg(F.sum(F.col("k") * F.coalesce(F.col("n_good"), F.lit(0))).cast("bigint").alias("count"))
        .orderBy(F.desc("count"), "star")
    )


def top_stars(
    spark: SparkSession,
    base_dir: str,
    gender: str = "MALE",
    min_score: float = 7.8,
    min_votes: int = 10001,
    out_dir: str | None = None,
) -> DataFrame:
    """Both gender rankings stored as headerless TSV folders; returns the one for ``gender``."""
    out = out_dir or run_dir(spark, "top_stars")
    roles, ratings = tables.roles(spark, base_dir), tables.ratings(spark, base_dir)
    stored = {}
    for g in ("MALE", "FEMALE"):
        ranking = star_ranking(roles, ratings, g, min_score, min_votes)
        stored[g] = write_tsv(ranking, f"{out}/{g.lower()}", "star string, count bigint")
    if gender in stored:
        return stored[gender].orderBy(F.desc("count"), "star")
    return star_ranking(roles, ratings, gender, min_score, min_votes)


def star_filmography_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per star: roles, distinct titles, active years and roles on rated titles."""
    key = TITLE_KEY + ["type"]
    per_title = tables.roles(spark, base_dir).groupBy("star", *key).agg(F.count(F.lit(1)).alias("k"))
    rated = (
        tables.ratings(spark, base_dir)
        .select(*key)
        .distinct()
        .withColumn("rated", F.lit(True))
    )
    joined = per_title.join(rated, key, "left")
    return joined.groupBy("star").agg(
        F.sum("k").cast("bigint").alias("n_roles"),
        F.count(F.lit(1)).alias("n_titles"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum(F.when(F.col("rated"), F.col("k")).otherwise(0)).cast("bigint").alias("n_rated_roles"),
    )


def _top_stars_sql(gender: str) -> str:
    return f"""WITH r AS (SELECT * FROM roles WHERE type = 'THEATRICAL_MOVIE' AND gender = '{gender}'),
t AS (SELECT * FROM ratings WHERE type = 'THEATRICAL_MOVIE')
SELECT r.star, count(t.title) FILTER (WHERE t.score >= 7.8 AND t.votes >= 10001)::BIGINT AS count
FROM r LEFT JOIN t ON r.title = t.title AND r.year = t.year AND r.num = t.num
GROUP BY r.star ORDER BY count DESC, r.star"""


TOP_STARS_SQL = _top_stars_sql("MALE")

STAR_FILMOGRAPHY_SUMMARY_SQL = """WITH k AS (SELECT DISTINCT title, year, num, type FROM ratings),
r AS (SELECT r.*, EXISTS (SELECT 1 FROM k WHERE k.title = r.title AND k.year = r.year
                          AND k.num = r.num AND k.type = r.type) AS rated FROM roles r)
SELECT star, count(*)::BIGINT AS n_roles, count(DISTINCT (title, year, num, type))::BIGINT AS n_titles,
       min(year) AS first_year, max(year) AS last_year,
       count(*) FILTER (WHERE rated)::BIGINT AS n_rated_roles
FROM r GROUP BY star"""
